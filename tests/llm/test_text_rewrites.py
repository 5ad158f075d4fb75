"""Removing repeats, resampling and fill-in-the-middle on small made-up rows, against plain Python versions."""

import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from spendlens.llm.fill_middle import Characters, fill_in_middle, original_text
from spendlens.llm.repeated_text import without_repeats
from spendlens.llm.resampling import frequent_features, resample, words

DOCS = "doc_id long, text string, row string, block int"


def phrases(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé中😀", k=rng.randint(1, 6))) for _ in range(40)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts that share passages, with runs of one letter, copies, a text thrice over and an empty one."""
    rng, shared, own = random.Random(3), phrases(1, 30), phrases(2, 400)
    rows = {i: "".join(rng.choice([rng.choice(shared), rng.choice(own), "a" * rng.randint(0, 200), "\n"]) for _ in range(rng.randint(0, 8))) for i in range(150)}
    return rows | {1000: rows[5] * 3, 1001: None, -5: rows[7], 1002: "", 1003: " ".join(own) * 2, 1004: "<P> marks <S>", 1005: "a" * 49, 1006: "a" * 50}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in texts.items()], DOCS).repartition(5).cache()


def plain_cut(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    first, found = {}, {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    for i, text in texts.items():
        gone = [False] * len(text)
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        spans = sum(b and not a for a, b in zip([False, *gone], gone))
        found[i] = (len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g))
    return found


@pytest.mark.parametrize("options", [{}, {"crowd": 3, "block_bytes": 2000}, {"length": 24}, {"length": 65, "crowd": 10}])
def test_repeats_match_brute_force(docs, texts, options):
    rows = without_repeats(docs, **options).collect()
    expected = plain_cut({i: (t or "").encode() for i, t in texts.items()}, options.get("length", 50))
    assert {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert rows[0].row.asDict().keys() == {"doc_id", "text", "row", "block"}


def test_repeats_of_odd_rows(spark, docs):
    line = "made up for this test: " * 5
    odd = spark.createDataFrame([(1, line, "", 0), (1, line, "", 0), (None, line, "", 0), (None, line, "", 0)], DOCS)
    found = without_repeats(odd).collect()
    assert sorted((r.row.doc_id or 9, r.n_removed) for r in found) == [(1, 0), (1, 0), (9, len(line)), (9, len(line))]
    assert without_repeats(docs.limit(0)).count() == 0
    assert [r.n_bytes for r in without_repeats(odd.selectExpr("doc_id", "'short' text").limit(1)).collect()] == [5]
    with pytest.raises(ValueError):
        without_repeats(docs, length=20)


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_features(text, pairs):
    found = plain_words(text)
    return [crc32(f.encode()) % 100 for f in found + ([f"{a} {b}" for a, b in zip(found, found[1:])] if pairs else [])]


@pytest.mark.parametrize("pairs", [False, True])
def test_resampling_matches_plain_version(spark, docs, texts, pairs):
    target = [t.upper() for t in phrases(1, 10)] + [None]
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), pairs=pairs, buckets=100, min_words=10, percent=30, seed=7)
    corpus, wanted = [0] * 100, [0] * 100
    for counts, all_texts in ((corpus, texts.values()), (wanted, target)):
        for text in all_texts:
            for bucket in plain_features(text, pairs):
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 100) / ((s + 1) * (sum(wanted) + 100)))) for s, t in zip(corpus, wanted)]
    expected = {}
    for i, text in texts.items():
        features = plain_features(text, pairs)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    open_ = sorted((i for i in texts if len(plain_words(texts[i])) >= 10), key=lambda i: (-expected[i][2], i))
    for place, i in enumerate(open_[: 30 * len(open_) // 100]):
        expected[i][3] = place + 1
    assert {r.row.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected


def test_resampling_of_odd_rows(spark, docs):
    text = " ".join(phrases(4, 3))
    odd = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (None, text, "", 0), (2, None, "", 0)], DOCS)
    rows = resample(odd, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 9 for r in rows) == [1, 2, 3, 9]
    assert len({r.score for r in rows if r.row.doc_id == 1}) == 1
    assert resample(docs.limit(0), docs).count() == 0


def test_frequent_features_only_save_work(docs, texts):
    few, many = (frequent_features(docs, pairs=True, head=head) for head in (20, 5000))
    assert 0 < len(few.states) <= 20 < len(many.states)
    for text in map(str.encode, filter(None, texts.values())):
        assert (few.features(text)[0] == many.features(text)[0]).all()
    assert words("Ab-c1_É".encode()) == [b"ab", b"c1", "É".encode()]


def plain_middle(id, text: str) -> tuple:
    n, digest = len(text), hashlib.sha256(f"1:{id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_match_plain_version_and_read_back(spark, docs, texts):
    found = docs.select("doc_id", fill_in_middle(docs.text, docs.doc_id).alias("found")).select("doc_id", "found.*")
    rows = {r.doc_id: r for r in found.withColumn("again", original_text(found.output, found.form)).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: plain_middle(i, t or "") for i, t in texts.items()}
    assert all(r.again == (texts[i] or "") for i, r in rows.items())
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    none = spark.createDataFrame([(None, "a text"), (None, "a text")], "doc_id long, text string")
    assert none.select(fill_in_middle(none.text, none.doc_id)).distinct().count() == 1
    assert docs.limit(0).select(fill_in_middle(docs.text, docs.doc_id)).count() == 0


def test_middles_cut_by_bytes_keep_whole_characters(docs, texts):
    found = docs.select("doc_id", fill_in_middle(docs.text, docs.doc_id, unit="bytes").alias("found")).select("doc_id", "found.*")
    for row in found.withColumn("again", original_text(found.output, found.form)).collect():
        assert row.again == (texts[row.doc_id] or "")


def test_characters_and_bytes():
    text = "aé中😀b" * 3
    index, offsets = Characters(text.encode()), [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert index.count == len(text)
    assert [index.byte_of(i) for i in range(len(text) + 1)] == offsets
    assert [index.character_of(b) for b in range(offsets[-1])] == [i for i, c in enumerate(text) for _ in c.encode()]
