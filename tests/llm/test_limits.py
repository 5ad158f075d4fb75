"""Very long texts, short benchmark items and odd widths; all texts are made up for the tests."""

import os
import random

import pytest

from spendlens.llm.decontamination import contained_items
from spendlens.llm.exact_dedup import exact_groups
from spendlens.llm.packing import pack
from spendlens.llm.storage import temporary_folder
from spendlens.llm.toxicity import fit_toxicity, toxicity
from spendlens.llm.warc import read_archives, read_record, warc_record, write_archives

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_long_runs_of_blanks_pack(spark):
    from tokenizers import Tokenizer

    table = spark.createDataFrame([(1, " " * 3_000_000), (2, "a" + "\n" * 5000 + "b"), (3, "a  b")], "doc_id long, text string")
    tokens = {r.doc_id: r.doc_tokens for r in pack(table, VOCABULARY, keep_ids=False).collect()}
    plain = Tokenizer.from_file(VOCABULARY)
    assert tokens == {r.doc_id: len(plain.encode(r.text, add_special_tokens=False).ids) + 1 for r in table.collect()}


@pytest.mark.parametrize("width", [1, 64, 1000, 1001])
def test_any_width_packs(spark, width):
    rng = random.Random(width)
    table = spark.createDataFrame([(i, "word " * rng.randint(0, 3 * min(width, 300))) for i in range(60)], "doc_id long, text string")
    pieces = pack(table, VOCABULARY, width=width, keep_ids=False).toPandas().sort_values(["sequence_id", "offset"])
    for _, one in pieces.groupby("sequence_id"):
        assert list(one.offset) == list(one.length.cumsum() - one.length) and one.length.sum() <= width


def test_contained_items_match_brute_force(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choices("abcdefgh", k=n))
    items = {i: some(rng.randint(1, 12)) for i in range(40)}
    docs = {i: some(rng.randint(0, 60)) + " " + rng.choice([*items.values(), ""]) for i in range(60)}
    expected = {}
    for i, item in items.items():
        words = item.split()
        n = min(5, len(words))
        shingles = {" ".join(words[k : k + n]) for k in range(len(words) - n + 1)}
        for d, text in docs.items():
            held = sum(f" {s} " in f" {' '.join(text.split())} " for s in shingles)
            if held >= 0.8 * len(shingles):
                expected[d, i] = (len(shingles), held)
    found = contained_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.item_shingles, r.shared_shingles) for r in found.collect()} == expected


def test_equal_texts_of_many_bytes_end_after_a_few_rounds(spark):
    long = "made up " * 300_000
    table = spark.createDataFrame([(1, long), (2, long), (3, long[:-1] + "!")], "doc_id long, text string")
    assert sorted((r.row.doc_id, r.keep_id, r.group_size) for r in exact_groups(table, carry=["doc_id"]).collect()) == [(1, 2, 2), (2, 2, 2), (3, 3, 1)]


def test_every_telling_term_counts_and_no_label_means_no_alarm(spark):
    rng = random.Random(9)
    clean = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30))
    # 2,500 invented insults, each in 12 of 3,000 texts.
    insults = ["x" + "".join(rng.choices("klmnopqrstuvwz", k=9)) for _ in range(2500)]
    dealt = [word for _ in range(12) for word in rng.sample(insults, 2500)]
    rows = [(i, clean() + " " + " ".join(dealt[i * 50 : i * 50 + 50])) for i in range(600)]
    rows += [(i, clean()) for i in range(600, 3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i, _ in rows], "doc_id long, toxic int")
    model = fit_toxicity(table, labels)
    assert sum(model._find(word) is not None for word in insults) == len(insults)
    for none in (labels.where("toxic = 0"), labels.limit(0)):
        unknowing = fit_toxicity(table, none)
        assert table.limit(5).select(toxicity(table.text, unknowing).score.alias("score")).where("score >= 0.5").count() == 0


def test_archive_records_have_all_mandatory_headers(spark):
    payload = "<p>é\r\n\r\n</p>".encode()
    original = read_record(warc_record(7, "http://a.example/x", payload, "D", "2024-01-02T03:04:05Z"))
    revisit = read_record(warc_record(3, None, payload, "D", "2024-01-02T03:04:05Z", 7))
    for headers, http, _ in (original, revisit):
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= set(headers)
        assert http["Content-Length"] == str(len(payload))
    assert original[2] == payload and revisit[2] == b""
    assert revisit[0]["WARC-Refers-To"] == original[0]["WARC-Record-ID"] != revisit[0]["WARC-Record-ID"]
    pages = spark.createDataFrame([(1, None, "x" * 5_000_000), (2, "http://a.example", None)], "page_id long, url string, html string")
    folder = temporary_folder(spark, "warc-test")
    found = {r.page_id: (r.url, r.payload_bytes) for r in read_archives(write_archives(pages, folder), folder).collect()}
    assert found == {1: (None, 5_000_000), 2: ("http://a.example", 0)}
    assert read_archives(write_archives(pages.limit(0), folder), folder).count() == 0
