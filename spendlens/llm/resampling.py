"""Importance resampling: draw the documents that look most like a target text.

Texts become bags of word features dealt into hashed buckets.  A bucket's gain
says how much more usual it is in the target than in the corpus; a document's
weight is the mean gain of its features.  Seeded Gumbel noise on the weights
makes the highest scores a random draw in proportion to importance.

A feature's bucket comes from the CRC-32 of its bytes.  Few words and pairs make
up most of a text, so the states of the frequent ones are counted once and sent
to every task; the rest are computed where they occur.
"""

from dataclasses import dataclass
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import saved

BUCKETS = 10_000
HEAD = 20_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
BLOCK_TEXTS = 500
# Digits, letters and all bytes above ASCII make words; A to Z count as a to z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WordStates(dict):
    """CRC-32 state after each frequent word; any other word's is computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Bucket of each frequent pair of words; any other pair's goes on from its first word's state."""

    def __init__(self, buckets: dict, states: WordStates, count: int):
        super().__init__(buckets)
        self.states, self.count = states, count

    def __reduce__(self):
        return PairBuckets, (dict(self), self.states, self.count)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.count


@dataclass
class Vocabulary:
    """Frequent words and pairs (None: single words only) over a number of buckets."""

    states: WordStates
    pairs: PairBuckets | None
    buckets: int

    def features(self, text: bytes | None) -> tuple[np.ndarray, int]:
        """Buckets of all features of a text, repeats included, and its number of words."""
        found = words(text)
        singles = np.fromiter(map(self.states.__getitem__, found), np.int64, len(found)) % self.buckets
        if self.pairs is None or len(found) < 2:
            return singles, len(found)
        pairs = np.fromiter(map(self.pairs.__getitem__, zip(found, found[1:])), np.int64, len(found) - 1)
        return np.concatenate([singles, pairs]), len(found)


def frequent_features(docs: DataFrame, text: str = "text", pairs: bool = False, buckets: int = BUCKETS, head: int = HEAD) -> Vocabulary:
    """The ``head`` most frequent words, and as many pairs, of all ``docs``.

    Each block of texts reports the features that take at least one in ``head``
    of its places, which leaves at most ``head`` to report.  What is missed is only slower
    to look up, never wrong.
    """

    def count(batches):
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary()).to_pylist()
            for a in range(0, len(texts), BLOCK_TEXTS):
                single, double = Counter(), Counter()
                for text in texts[a : a + BLOCK_TEXTS]:
                    found = words(text)
                    single.update(found)
                    if pairs:
                        double.update(zip(found, found[1:]))
                for kind in (single, double):
                    least = kind.total() / head
                    common = [(f if kind is single else b" ".join(f), n) for f, n in kind.items() if n >= least and n > 1]
                    yield pa.RecordBatch.from_pydict({"feature": pa.array([f for f, _ in common], pa.binary()), "n": pa.array([n for _, n in common], pa.int64())})

    found = docs.select(text).mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    pair = F.position(F.lit(b" "), F.col("feature")) > 0
    top = lambda rows: [bytes(row.feature) for row in rows.orderBy(F.desc("n"), "feature").limit(head).collect()]
    found = saved(found, "frequent-features") if pairs else found
    states = WordStates({word: crc32(word) for word in top(found.where(~pair) if pairs else found)})
    if not pairs:
        return Vocabulary(states, None, buckets)
    return Vocabulary(states, PairBuckets({tuple(p.split(b" ")): crc32(p) % buckets for p in top(found.where(pair))}, states, buckets), buckets)


def bucket_totals(docs: DataFrame, vocabulary, text: str = "text") -> np.ndarray:
    """Number of features of all ``docs`` in each bucket; ``vocabulary`` is a broadcast one."""

    def count(batches):
        buckets = vocabulary.value.buckets
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                total += np.bincount(vocabulary.value.features(text)[0], minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    totals = np.zeros(vocabulary.value.buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the corpus, rounded down."""
    size, corpus_size, target_size = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: float((t + 1) * (corpus_size + size)) / float((s + 1) * (target_size + size))
    return np.array([floor(1000 * log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, text: str = "text", id: str = "doc_id", target_text: str = "text", carry: list[str] | None = None,
    pairs: bool = False, buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Every row with its weight against ``target``, its score, and its rank if drawn.

    ``percent`` of the rows with at least ``min_words`` words are drawn, the
    highest scores first and smaller ids first among equal ones.  Returns
    ``row`` (struct of the ``carry`` columns, all by default), ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1; NULL where not drawn).

    A NULL text has no words and weight 0.  Repeated rows score alike and are
    drawn one by one; NULL ids come last among equal scores.  An empty target
    favours what is rare in ``docs``; empty ``docs`` give an empty result.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(frequent_features(docs, text, pairs, buckets))
    gain = context.broadcast(gains(bucket_totals(docs, vocabulary, text), bucket_totals(target, vocabulary, target_text)))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            features, count = vocabulary.value.features(text)
            rows.append((count, len(features), int(gain.value[features].sum()) // max(len(features), 1)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_words", "n_features", "weight"])

    carry = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), F.col(id).alias("id"), weigh(F.col(text)).alias("found"))
    rows = rows.select("row", "id", "found.*", (F.col("found.weight") + _noise(F.col("id"), seed)).alias("score"), F.monotonically_increasing_id().alias("uid"))
    rows = saved(rows, "resampling-scores")
    # Scores are whole thousandths of logarithms: few values, however many rows.
    places = rows.where(F.col("n_words") >= min_words).groupBy(F.col("score").alias("level")).count()
    places = saved(places.select("level", "count", (F.sum("count").over(Window.orderBy(F.desc("level"))) - F.col("count")).alias("before")), "resampling-levels")
    drawn = (places.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] * percent) // 100
    open_ = rows.join(places.where(F.col("before") < drawn), (F.col("score") == F.col("level")) & (F.col("n_words") >= min_words))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("level").orderBy(F.col("id").asc_nulls_last(), "uid"))
    ranks = open_.select(F.col("uid").alias("at"), rank.alias("rank")).where(F.col("rank") <= drawn)
    return rows.join(ranks, F.col("uid") == F.col("at"), "left").select("row", "n_features", "weight", "score", "rank")
