"""Text classifier: logistic regression over hashed word n-grams, trained online.

Features are the text's words and word pairs, and the same for the words'
marks (capitals, digits and punctuation, letters left out), hashed into a fixed
number of buckets.  Weights are trained with follow-the-regularised-leader
(FTRL-Proximal) updates; a score is one sparse dot product per text.
"""

from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
TRAINING_ROWS = 20_000

_SPACE = b" \t\n\r\x0b\x0c"
_TO_MARKS = bytes(65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))
_LETTERS = bytes([*range(97, 123), *range(128, 256)])
_REPEAT = 0x5BD1E995


@dataclass(frozen=True)
class Settings:
    """FTRL-Proximal rates and penalties, and passes over the training rows."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3


def _ngrams(words: list[bytes], seed: int) -> np.ndarray:
    """Hashes of the words and of neighbouring pairs; a word after itself is one common pair."""
    ones = np.fromiter(map(crc32, words, repeat(seed)), np.uint32, len(words))
    pairs = ones[:-1] * np.uint32(0x9E3779B1) + ones[1:]
    pairs[ones[:-1] == ones[1:]] = _REPEAT + seed
    return np.concatenate([ones, pairs ^ np.uint32(seed)])


def features(text: bytes | None) -> np.ndarray:
    """Bucket of every n-gram of the whole text, repeats included."""
    text = text or b""
    marks = text.translate(_TO_MARKS, _LETTERS)
    while b"AA" in marks:
        marks = marks.replace(b"AA", b"A")
    hashes = np.concatenate([_ngrams(text.lower().split(), 1), _ngrams(marks.split(), 2)])
    return (hashes ^ (hashes >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _scale(buckets: np.ndarray) -> float:
    return 1 / np.sqrt(max(len(buckets), 1))


def sparse_row(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Different buckets of a text and their values, the intercept last."""
    buckets = features(text)
    where, counts = np.unique(buckets, return_counts=True)
    return np.append(where, BUCKETS).astype(np.int32), np.append(counts * _scale(buckets), 1).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], settings: Settings = Settings()) -> np.ndarray:
    """Weights of the buckets, the intercept last, from the :func:`sparse_row` of every text."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            where, values = rows[i]
            own = _weights(z[where], n[where], settings)
            error = 1 / (1 + np.exp(-np.clip(own @ values, -30, 30))) - labels[i]
            slope = error * values
            squares = slope * slope
            z[where] += slope - (np.sqrt(n[where] + squares) - np.sqrt(n[where])) / settings.alpha * own
            n[where] += squares
    return _weights(z, n, settings).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    return np.where(np.abs(z) > s.l1, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2), 0.0)


def score(text: bytes | None, weights: np.ndarray) -> float:
    """Probability of label 1."""
    buckets = features(text)
    total = float(weights[buckets].sum(dtype=np.float64)) * _scale(buckets) + float(weights[BUCKETS])
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def bounded_sample(labelled: DataFrame, id: str, rows: int) -> DataFrame:
    """About ``rows`` of ``labelled`` at most, chosen by a hash of the id, the same on every run."""
    total = labelled.count()
    if total <= rows:
        return labelled
    slots = 1 << 20
    return labelled.where(F.pmod(F.xxhash64(F.col(id)), F.lit(slots)) < int(slots * rows / total))


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", id: str = "doc_id", rows: int = TRAINING_ROWS, settings: Settings = Settings()) -> np.ndarray:
    """Train on the labelled documents; ``labels`` has ``id`` and a 0/1 column ``label``.

    At most about ``rows`` labelled documents are used; rows without a label are
    left out.  Without any label every score is one half.  Texts become sparse
    features in parallel; the one task that learns holds these alone, at most
    2 MB for a text of any length.  Repeated rows of a document count each time.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
    known = bounded_sample(known, "_id", rows)
    # One order on every run, so that the weights are the same after a retry.
    sample = docs.select(F.col(text).alias("text"), F.col(id).alias("_id")).join(F.broadcast(known), "_id").select("text", "_label", "_id")

    def prepare(batches):
        for batch in batches:
            rows = [sparse_row(text) for text in batch.column(0).cast(pa.binary()).to_pylist()]
            buckets, values = (pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([buckets, values, *batch.columns[1:]], ["buckets", "values", "_label", "_id"])

    def learn(batches):
        rows, marks = [], []
        for batch in batches:
            buckets, values, labels = (column.to_pylist() for column in batch.columns[:3])
            rows += [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for b, v in zip(buckets, values)]
            marks += labels
        yield pa.RecordBatch.from_pydict({"weights": [train(rows, marks, settings).tobytes()]})

    kind = sample.schema["_id"].dataType.simpleString()
    prepared = sample.mapInArrow(prepare, f"buckets binary, values binary, _label int, _id {kind}")
    trained = prepared.repartition(1).sortWithinPartitions("_id", F.xxhash64("buckets", "values")).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(trained[0]["weights"], np.float32) if trained else np.zeros(BUCKETS + 1, np.float32)


def scored(text: Column, weights: np.ndarray) -> Column:
    """Score of a text column between 0 and 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([score(t, weights) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return of(text)
