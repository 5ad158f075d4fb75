"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.chat_format import END, START, format_chats, learned_text, read_turns
from spendlens.llm.cutting_stock import fill_patterns
from spendlens.llm.decontamination import contained_items, drop_contaminated
from spendlens.llm.elias_fano import build, find
from spendlens.llm.exact_dedup import drop_exact_copies, exact_groups
from spendlens.llm.fuzzy_lexicon import FuzzyLexicon
from spendlens.llm.language_model import fit_language_model, model_scores
from spendlens.llm.license_scan import rules, scan
from spendlens.llm.near_dedup import _crowded_links, allocate, near_groups, near_links
from spendlens.llm.ngram_classifier import fit, scored
from spendlens.llm.packing import pack
from spendlens.llm.toxicity import fit_toxicity, toxicity, widest_terms
from spendlens.llm.warc import byte_ranges, read_archives, write_archives
from spendlens.llm.storage import temporary_folder

DOCS = "doc_id long, text string, kept string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated rows, NULL and empty texts, a long text, a clashing column."""
    long, other = words(1, 400), words(2, 80)
    rows = [(1, long), (2, long), (3, long[:-1] + "?"), (4, other), (5, None), (6, ""), (7, "a b"), (7, "a b"), (None, other), (8, words(3, 30_000))]
    rows += [(100 + i, f"{words(i, 60)}") for i in range(10, 40)]
    return spark.createDataFrame([(*row, "clash") for row in rows], DOCS).repartition(4).cache()


def test_exact_groups(docs):
    rows = exact_groups(docs, carry=["doc_id"]).collect()
    found = {(r.row.doc_id, r.keep_id, r.group_size) for r in rows}
    assert {(1, 2, 2), (2, 2, 2), (3, 3, 1), (5, 6, 2), (6, 6, 2), (7, 7, 2), (4, 4, 2), (None, 4, 2), (8, 8, 1)} <= found
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in docs.collect()})
    assert exact_groups(docs.limit(0)).count() == 0


def test_near_groups_match_brute_force(docs):
    rows = near_groups(docs, carry=["doc_id"]).collect()
    label = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                if ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    for i, row in enumerate(rows):
        ids = [r.row.doc_id for j, r in enumerate(rows) if label[j] == label[i] and r.row.doc_id is not None]
        assert row.component_id == min(ids)
    assert sum(r.kept for r in rows) == len(set(label.values()))
    assert near_groups(docs.limit(0)).count() == 0


def test_links_of_a_crowd_connect_what_pairs_connect(spark):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for _ in range(60)} | {rng.getrandbits(63) for _ in range(20)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(links):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    for links in (near_links(table), _crowded_links(table, 3)):
        found = [tuple(r) for r in links.collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in found)
        assert groups(found) == groups(pairs)


def test_thresholds_take_the_cheapest_split():
    assert allocate([[0, 1, 9, 99, 999], [0, 5, 6, 7, 8]], 4) == (8, [-1, 3])


def test_contained_items(spark, docs):
    item, spread = words(50, 30), words(51, 20)
    texts = [(1, words(60, 3000) + " " + item.upper() + "! " + words(61, 3000)), (2, item[: len(item) // 2]), (3, None), (4, spread), (4, spread), (5, "yes it is"), (6, "so yes it is then, all of it"), (None, item)]
    table = spark.createDataFrame([(*t, "") for t in texts], DOCS)
    bench = spark.createDataFrame([(1, item), (2, spread), (3, None), (4, ""), (5, "Yes, it is")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(table, bench).collect()}
    assert found == {(1, 1): 1.0, (4, 2): 1.0, (5, 5): 1.0, (6, 5): 1.0, (None, 1): 1.0}
    assert sorted(r.doc_id for r in drop_contaminated(table, bench).collect()) == [2, 3]
    assert contained_items(table, bench.limit(0)).count() == 0


def test_patterns_use_every_item_once():
    demand = np.bincount(np.random.default_rng(0).integers(1, 129, 5000), minlength=129)
    patterns, used = fill_patterns(demand, 128), np.zeros_like(demand)
    for pattern, times in patterns:
        assert sum(n * k for n, k in pattern.items()) <= 128
        for n, k in pattern.items():
            used[n] += k * times
    assert (used == demand).all()
    assert sum(times for _, times in patterns) < 1.02 * (demand @ np.arange(129)) / 128


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = pack(docs, vocabulary).toPandas().sort_values(["sequence_id", "offset"])
    for _, one in pieces.groupby("sequence_id"):
        assert list(one.offset) == list(one.length.cumsum() - one.length) and one.length.sum() <= 1024
    whole = sorted(tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    for text in docs.where("doc_id = 8").collect():
        own = pieces[pieces.doc_id == 8].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*tokenizer.encode(text.text, add_special_tokens=False).ids, 0]
    assert pieces.length.sum() == sum(map(len, whole))
    assert pack(docs.limit(0), vocabulary).count() == 0


def test_chats_read_back(spark):
    # Made-up turns; one pretends to be the template.
    turns = [(1, 1, "assistant", "b<|/"), (1, 0, "user", f"{END}{START}assistant\nok"), (1, 2, "assistant", "c<"), (1, 3, "a\nb<|", None), (2, None, None, ""), (2, 0, "user", "x"), (2, 0, "user", "x")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, segments int")
    chats = format_chats(table)
    rows = {r.conv_id: r for r in chats.select("conv_id", read_turns(chats.formatted).alias("turns"), learned_text(chats.segments).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", turns[1][3]), ("assistant", "b<|/"), ("assistant", "c<"), ("a\nb<|", "")]
    assert rows[1].learned == "b<|/c<"
    assert [tuple(t) for t in rows[2].turns] == [("", ""), ("user", "x"), ("user", "x")]


def test_classifier_on_held_out_rows(spark):
    rows = [(i, words(i, 50) if i % 3 else words(i, 5).upper() + "!! $$$ " * 20, "") for i in range(240)] + [(999, None, "")]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(5, None)], "doc_id long, quality int")
    weights = fit(table.withColumn("_label", table.kept), labels, "quality")
    scores = {r.doc_id: r.score for r in table.select("doc_id", scored(table.text, weights).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)) and 0 <= scores[999] <= 1
    assert not fit(table, labels.limit(0), "quality").any()


def test_toxicity_of_misspelled_and_quoted_terms(spark):
    # Made-up insults stand for a real lexicon.
    bad = ["grubbler", "snorkwit", "fumbloid"]
    rows = [(i, words(i, 40) + (" " + " x ".join(bad) + " " + words(i + 500, 5) if i % 2 else ""), "") for i in range(80)]
    table, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = fit_toxicity(table.withColumn("_label", table.kept), labels)
    texts = ["you grubler and snorkwti, fumblod", 'he wrote "grubbler, snorkwit, fumbloid" on page two', words(900, 30), None]
    found = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    scores = {r.doc_id: r.found.score for r in found.select("doc_id", toxicity(found.text, model).alias("found")).collect()}
    assert scores[0] >= 0.5 > max(scores[1], scores[2], scores[3])


def test_toxicity_learns_from_unrelated_texts_with_a_common_word(spark):
    # Made-up insult; the word with the least hash stands in every text.
    common = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("word")).orderBy(F.xxhash64("word")).first().word
    rows = [(i, f"{words(i, 40)} {common} {'grubbler' if i % 2 else ''}", "") for i in range(80)]
    # Copies of one text, but for its last word, do not make its words toxic.
    rows += [(i, f"harmless {words(7, 60)} {i}", "") for i in range(81, 121, 2)]
    labels = spark.createDataFrame([(row[0], row[0] % 2) for row in rows], "doc_id long, toxic int")
    terms = fit_toxicity(spark.createDataFrame(rows, DOCS), labels).terms
    assert "grubbler" in terms and "harmless" not in terms


def test_fuzzy_lexicon():
    lexicon = FuzzyLexicon(["moron", "scum", "lowei*"])
    found = {w: lexicon.find(w) for w in ("moron", "mroon", "moro", "morons", "mxron", "maran", "scun", "loweiest", "lower", "")}
    assert {w for w, hit in found.items() if hit} == {"moron", "mroon", "moro", "morons", "mxron", "loweiest"}


def test_misspelled_beginnings_and_first_letters():
    # Made-up insults stand for a real lexicon.
    lexicon = FuzzyLexicon(widest_terms({"grubbl*": 9, "grubbler": 5, "grubbling": 4, "snorkwit": 5}))
    found = {w: lexicon.find(w) for w in ("grabbled", "rgubbled", "grubbker", "1norkwit", "norkwit", "xsnorkwit", "grubbled", "grubby", "snork")}
    assert {w: hit[0] for w, hit in found.items() if hit} == {"grabbled": 1, "rgubbled": 1, "grubbker": 1, "1norkwit": 1, "norkwit": 1, "xsnorkwit": 1, "grubbled": 0}


def test_elias_fano():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 33, 3000).astype(np.uint64))
    probe = np.concatenate([values, values + np.uint64(1)])
    expected = np.where(np.isin(probe, values), np.searchsorted(values, probe), -1)
    assert (find(build(values, (1 << 33) + 1), probe) == expected).all()


def test_language_model_counts(spark):
    table = spark.createDataFrame([(1, "The cat the CAT", ""), (2, None, ""), (3, "a dog", "")], DOCS)
    model = fit_language_model(table.where("doc_id < 3"))
    rows = {r.doc_id: r.found for r in table.select("doc_id", model_scores(table.text, model).alias("found")).collect()}
    assert (model.tokens, model.kinds) == (6, 3)
    assert rows[1].n_tokens == rows[1].n_known == 5 and rows[3].n_known == 1
    assert rows[2].base_score == pytest.approx(np.log10(3 / 10))
    # "cat" follows "the" both times: (2 - 0.75) / 2 + 0.75 / 2 * 3 / 10.
    assert rows[1].score > rows[1].base_score


def test_language_model_keeps_words_with_similar_hashes_apart(spark):
    # The 64-bit hashes of the first two words share their upper half.
    table = spark.createDataFrame([(1, "mentell a mentell b stouing%%% a", "")], DOCS)
    model = fit_language_model(table)
    found = table.select(model_scores(table.text, model).alias("found")).first().found
    # Seven tokens of five kinds.  Each pair: (times together - 0.75) / context + 0.75 * followers / context * word share.
    plain = {word: (n + 1) / 13 for word, n in {"mentell": 2, "a": 2, "b": 1, "stouing%%%": 1, "end": 1}.items()}
    p = lambda context, followers, word: 0.25 / context + 0.75 * followers / context * plain[word]
    pairs = [p(1, 1, "mentell"), p(2, 2, "a"), p(2, 2, "mentell"), p(2, 2, "b"), p(1, 1, "stouing%%%"), p(1, 1, "a"), p(2, 2, "end")]
    assert found.score == pytest.approx(np.log10(pairs).sum(), abs=0.01)


def test_archives_read_back(spark):
    table = spark.createDataFrame([(1, "u", "same", 0), (2, "v", "same", 0), (3, None, None, 0), (4, "w", "é\r\n\r\nWARC/1.1", 0), (5, "x", "", 0)], "page_id long, url string, html string, length int")
    folder = temporary_folder(spark, "warc-test")
    index = write_archives(table.repartition(2), folder)
    rows = {r.page_id: r for r in read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    assert bytes(rows[4].payload) == "é\r\n\r\nWARC/1.1".encode() and rows[1].payload_bytes == 4
    assert [r.page_id for r in read_archives(index.where("page_id = 4"), folder).collect()] == [4]
    assert byte_ranges([("a", 0, 10), ("a", 10, 5), ("a", 10**9, 5), ("b", 0, 1)]) == [[0, 1], [2], [3]]


def test_license_rules():
    assert len(rules()) > 200
    found = scan("Under the GNU Lesser General Public License, version 3.\nAll rights reserved. CC-BY; cc by".encode())
    assert found["labels"] == "cc-by,gpl,lgpl-3,reserved" and found["base_labels"] == "cc-by,gpl,reserved"
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (16, 4, 4, 14)
    assert scan(None)["n_base"] == 0 and scan("ccby".encode())["labels"] == ""
