"""Packing token sequences of one width from documents of any length.

Documents are tokenized and cut into full-width pieces and a shorter tail.  The
tails' length histogram is a cutting-stock problem
(:mod:`spendlens.llm.cutting_stock`); its patterns say which lengths share a
sequence.  Pieces are ranked within their length class and take the patterns'
places in that order, so the assignment is a lookup and no task sees more than
its share of the pieces.
"""

import base64
import os
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spendlens.llm.cutting_stock import fill_patterns
from spendlens.llm.storage import saved

WIDTH = 1024
CLASSES = 128
END_ID = 0

# Split pattern and end-of-text token of the byte-level BPE vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")


@lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """Text -> token ids for a byte-level BPE ``vocabulary`` (a tokenizers JSON file, its ranks file beside it).

    The ranks give the same ids several times faster; texts with very long
    runs of blanks or of anything else go through the JSON tokenizer, which
    copes with them.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.splitext(vocabulary)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    careful = Tokenizer.from_file(vocabulary)

    def encode(text: str) -> np.ndarray:
        if LONG_RUN.search(text):
            return np.array(careful.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def _classes(width: int) -> tuple[int, int]:
    """Ids per length class, and number of classes, at most ``CLASSES``."""
    step = -(-width // CLASSES)
    return step, width // step


def token_pieces(docs: DataFrame, vocabulary: str, text: str = "text", id: str = "doc_id", width: int = WIDTH, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``width`` ids of every document, each document ended by id 0.

    Besides ``id``, ``start``, ``length``, ``doc_tokens``, ``ids_crc32`` and
    ``ids`` (little-endian unsigned 32-bit, NULL unless ``keep_ids``), a piece
    has its length ``class`` and its ``rank`` among its task's (``part``)
    pieces of that class.
    """
    step, classes = _classes(width)
    fields = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "ids_crc32", "class", "part", "rank")]
    schema = StructType([StructField("id", docs.schema[id].dataType), *fields, StructField("ids", BinaryType())])

    def cut(batches):
        encode, part, ranks = encoder(vocabulary), TaskContext.get().partitionId(), [0] * (classes + 1)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(tokens), width):
                    ids = tokens[start : start + width].tobytes()
                    length = len(ids) // 4
                    kind = min(-(-length // step), classes)
                    rows.append((i, start, length, len(tokens), crc32(ids), kind, part, ranks[kind], ids if keep_ids else None))
                    ranks[kind] += 1
                if len(rows) >= 4000:
                    yield _batch(batch, rows)
                    rows = []
            if rows:
                yield _batch(batch, rows)

    def _batch(batch, rows):
        where, *values = zip(*rows)
        columns = [batch.column(0).take(pa.array(where)), *(pa.array(v, pa.int64()) for v in values[:-1]), pa.array(values[-1], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack(docs: DataFrame, vocabulary: str, text: str = "text", id: str = "doc_id", width: int = WIDTH, keep_ids: bool = True) -> DataFrame:
    """Every piece of :func:`token_pieces` with its ``sequence_id`` and ``offset`` there.

    Offsets have no gaps and a sequence holds at most ``width`` ids.  A NULL or
    empty text is the end id alone; repeated rows are packed once each.
    """
    pieces = saved(token_pieces(docs, vocabulary, text, id, width, keep_ids), "pieces")
    counts = saved(pieces.groupBy("class", "part").agg((F.max("rank") + 1).alias("n")), "piece-counts")
    demand = np.zeros(_classes(width)[1] + 1, np.int64)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        demand[row["class"]] = row["n"]
    places = docs.sparkSession.createDataFrame(_places(demand), "kind long, low long, high long, copies long, first long, slot long")
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counts.select("class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-ranks")
    ranked = pieces.join(before, ["class", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    within = (F.col("class") == F.col("kind")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    # One row per pattern and length class: their number depends on the width only.
    placed = ranked.join(F.broadcast(places), within).withColumn("nth", F.col("rank") - F.col("low"))
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor(F.col("nth") / F.col("copies"))).withColumn("slot", F.col("slot") + F.col("nth") % F.col("copies"))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(id), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def _places(demand: np.ndarray) -> list[tuple]:
    """Ranks ``low`` to ``high`` of a class take ``copies`` places per sequence from sequence ``first`` on."""
    widest, tails = len(demand) - 1, demand.copy()
    full, tails[widest] = int(demand[widest]), 0
    patterns = [({widest: 1}, full)] if full else []
    taken, first, out = np.zeros_like(demand), 0, []
    for pattern, times in patterns + fill_patterns(tails, widest):
        slot = 0
        for kind, copies in sorted(pattern.items(), reverse=True):
            low = int(taken[kind])
            taken[kind] += copies * times
            out.append((kind, low, int(taken[kind]), copies, first, slot))
            slot += copies
        first += times
    return out
