"""Removing passages that stand in an earlier document too, to the byte.

A repeated passage is a set of equal windows, runs of ``length`` bytes.  The
suffixes that start them are found by a radix sort that stops at that depth
(:mod:`spendlens.llm.suffix_radix`), spread over the cluster:

1. Texts are dealt into blocks.  Each block asks which of its windows' anchors
   occur in other documents; tasks that each hold a share of the anchors answer.
2. Windows with such an anchor go to tasks by anchor, each distinct string of
   them once a block.  A task sorts them through all their bytes; equal groups
   are the repeated windows, and the least document of each group goes back.
3. Each block cuts the bytes that a window of an earlier document covers.

A passage in very many documents costs one string a block.  An anchor with very
many occurrences, whose surroundings may all differ, is dealt by whole windows.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.llm.storage import saved
from spendlens.llm.suffix_radix import DIGIT, anchored_runs, least_owners

LENGTH = 50
BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARE = 32
CROWD = 20_000
# What the tasks answer for an anchor: in one document only (0), in several, or in a crowd.
SHARED, CROWDED = 1, 2


def _packed(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array).tobytes(), 1)


def _unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _blocks(batches, block_bytes: int):
    """Rows of one block each from batches of ``row``, ``id`` and ``text``."""
    for batch in batches:
        texts = [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]
        sizes = np.array(list(map(len, texts)), np.int64)
        block = (np.cumsum(sizes) - sizes) // block_bytes
        edges = np.append(np.nonzero(np.append(True, block[1:] != block[:-1]))[0], len(texts)) if texts else [0]
        for a, b in zip(edges, edges[1:]):
            yield pa.RecordBatch.from_pydict({
                "rows": pa.ListArray.from_arrays([0, b - a], batch["row"].slice(a, b - a)),
                "ids": [_packed(batch["id"].slice(a, b - a).fill_null(2**63 - 1).to_numpy())],
                "sizes": [_packed(sizes[a:b])],
                "texts": [zstandard.compress(b"".join(texts[a:b]), 1)],
            })


class Block:
    """Texts of one block with the windows' anchors, each distinct anchor once, in order of the shares they belong to."""

    def __init__(self, row: dict, length: int, shares: int):
        self.length, self.shares = length, shares
        self.text = zstandard.decompress(row["texts"])
        self.data = np.frombuffer(self.text, np.uint8)
        self.ids, self.ends = _unpacked(row["ids"], np.int64), np.cumsum(_unpacked(row["sizes"], np.int64))
        self.starts, self.counts, self.owner, anchors = anchored_runs(self.data, self.ends, length)
        keys = ((anchors % np.uint64(shares)) << np.uint64(40)) | (anchors >> np.uint64(24))
        self.keys, self.anchor = np.unique(keys, return_inverse=True)
        self.edges = np.searchsorted(self.keys, np.arange(shares + 1, dtype=np.uint64) << np.uint64(40))

    def anchors(self):
        """Per share: its number, the anchors and the number of documents that hold each."""
        order = np.lexsort((self.ids[self.owner], self.anchor))
        anchor, id = self.anchor[order], self.ids[self.owner][order]
        fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (id[1:] != id[:-1]))[: len(anchor)]
        documents = np.minimum(np.bincount(anchor[fresh], minlength=len(self.keys)), 65535).astype(np.uint16)
        for share in np.nonzero(np.diff(self.edges))[0]:
            a, b = self.edges[share : share + 2]
            yield int(share), _packed(np.diff(self.keys[a:b], prepend=np.uint64(int(share) << 40))), _packed(documents[a:b])

    def strings(self, answers):
        """Distinct strings of windows whose anchors are shared, and where they stand.

        Returns the strings' shares, the strings, and for each occurrence the
        number of its string, its start and its text's id.
        """
        state = np.zeros(len(self.keys), np.uint8)
        for answer in answers or []:
            a, b = self.edges[answer["share"] : answer["share"] + 2]
            state[a:b] = _unpacked(answer["state"], np.uint8)
        live = np.nonzero(state[self.anchor])[0]
        crowded, reach = state[self.anchor[live]] == CROWDED, self.length - 1
        shares = (self.keys[self.anchor[live]] >> np.uint64(40)).astype(np.int64)
        found, places, which, starts, owners = {}, [], [], [], []
        for start, count, owner, share, crowd in zip(self.starts[live].tolist(), self.counts[live].tolist(), self.owner[live].tolist(), shares.tolist(), crowded.tolist()):
            for first, n in ((p, 1) for p in range(start, start + count)) if crowd else ((start, count),):
                string = self.text[first : first + n + reach]
                number = found.setdefault(string, len(found))
                if number == len(places):
                    places.append(xxh64_intdigest(string) % self.shares if crowd else share)
                which.append(number)
                starts.append(first)
                owners.append(owner)
        return np.array(places, np.int64), list(found), np.array(which, np.int64), np.array(starts, np.int64), self.ids[np.array(owners, np.int64)]


def _least_of(strings: int, which: np.ndarray, ids: np.ndarray) -> np.ndarray:
    least = np.full(strings, 2**63 - 1)
    np.minimum.at(least, which, ids)
    return least


def _shared_anchors(table: pa.Table, crowd: int) -> pa.Table:
    """For one share of the anchors: which of each block's are in several documents."""
    parts = [np.cumsum(_unpacked(keys, np.uint64)) for keys in table["anchors"].to_pylist()]
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    documents = np.bincount(place, np.concatenate([_unpacked(n, np.uint16) for n in table["documents"].to_pylist()]))
    state = np.where(documents > crowd, CROWDED, np.where(documents > 1, SHARED, 0)).astype(np.uint8)[place]
    cuts = np.cumsum([0, *map(len, parts)])
    found = [_packed(state[a:b]) if state[a:b].any() else None for a, b in zip(cuts, cuts[1:])]
    answers = pa.table({"block": table["block"], "share": table["share"], "state": pa.array(found, pa.binary())})
    return answers.filter(answers["state"].is_valid())


def _repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """For one share of the strings: the least document of each window, where it precedes the block's own least."""
    seen, parts = {}, []
    for text, sizes, owners in zip(*(table[name].to_pylist() for name in ("strings", "sizes", "owners"))):
        text, ends, owners = zstandard.decompress(text), np.cumsum(_unpacked(sizes, np.uint16), dtype=np.int64), _unpacked(owners, np.int64)
        numbers = [seen.setdefault(text[a:b], len(seen)) for a, b in zip([0, *ends.tolist()], ends.tolist())]
        parts.append((np.array(numbers), owners))
    least = _least_of(len(seen), np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
    sizes = np.fromiter(map(len, seen), np.int64, len(seen))
    windows = sizes - length + 1
    begins = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes) - sizes - begins, windows)
    best = least_owners(np.frombuffer(b"".join(seen), np.uint8), starts, np.repeat(least, windows), length)
    lowest = np.minimum.reduceat(best, begins)

    blocks, shares, entries, firsts = [], [], [], []
    for block, share, (numbers, owners) in zip(table["block"].to_pylist(), table["share"].to_pylist(), parts):
        better = np.nonzero(lowest[numbers] < owners)[0]
        if len(better):
            own = numbers[better]
            at = np.arange(windows[own].sum()) + np.repeat(begins[own] - np.cumsum(windows[own]) + windows[own], windows[own])
            blocks.append(block)
            shares.append(share)
            entries.append(_packed(better))
            firsts.append(_packed(best[at]))
    return pa.table({
        "block": pa.array(blocks, pa.int64()), "share": pa.array(shares, pa.int32()),
        "entries": pa.array(entries, pa.binary()), "owners": pa.array(firsts, pa.binary()),
    })


def _covered(block: Block, anchors, windows) -> np.ndarray:
    """Which bytes of a block stand in a window of an earlier document."""
    places, strings, which, starts, ids = block.strings(anchors)
    covered = np.zeros(len(block.data), bool)
    counts = np.fromiter(map(len, strings), np.int64, len(strings)) - block.length + 1
    begins = np.cumsum(counts) - counts
    least = np.repeat(_least_of(len(strings), which, ids), counts)
    order = np.argsort(places, kind="stable")
    edges = np.searchsorted(places[order], np.arange(block.shares + 1))
    for answer in windows or []:
        own = order[edges[answer["share"]] :][_unpacked(answer["entries"], np.int64)]
        at = np.arange(counts[own].sum()) + np.repeat(begins[own] - np.cumsum(counts[own]) + counts[own], counts[own])
        least[at] = _unpacked(answer["owners"], np.int64)
    for a in range(0, len(which), 100_000):
        own, first = which[a : a + 100_000], starts[a : a + 100_000]
        nth = np.arange(counts[own].sum()) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        earlier = least[np.repeat(begins[own], counts[own]) + nth] < np.repeat(ids[a : a + 100_000], counts[own])
        hit = (np.repeat(first, counts[own]) + nth)[earlier]
        if len(hit):
            low, span = hit.min(), np.ptp(hit) + block.length
            marks = np.bincount(hit - low, minlength=span + 1) - np.bincount(hit - low + block.length, minlength=span + 1)
            covered[low : low + span] |= np.cumsum(marks)[:span] > 0
    return covered


def without_repeats(
    docs: DataFrame, text: str = "text", id: str = "doc_id", carry: list[str] | None = None, length: int = LENGTH,
    block_bytes: int = BLOCK_BYTES, crowd: int = CROWD,
) -> DataFrame:
    """Every row with its text less all bytes that a document with a smaller ``id`` has in a run of ``length`` bytes.

    Returns ``row`` (struct of the ``carry`` columns, all by default),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes).  Texts are read as UTF-8 bytes and judged as they came,
    not by what is left of the others.  ``id`` is a whole number; rows with equal ids
    take nothing from each other, so repeated rows stay as they are, and a
    NULL id comes after all others.  NULL texts are empty.  ``length`` is at
    least 24.  An empty table gives an empty result.

    A task holds one block of about ``block_bytes`` at a time.  An anchor in
    more than ``crowd`` documents is dealt by whole windows; neither changes
    the result.
    """
    if length < DIGIT:
        raise ValueError(f"length must be at least {DIGIT}")
    carry = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    row = rows.schema["row"].dataType.simpleString()
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, block_bytes), f"rows array<{row}>, ids binary, sizes binary, texts binary")
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()), "repeats-blocks")
    shares = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_SHARE)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asked = list(Block(row, length, shares).anchors())
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(asked), pa.int64()), "share": pa.array([a[0] for a in asked], pa.int32()),
                    "anchors": pa.array([a[1] for a in asked], pa.binary()), "documents": pa.array([a[2] for a in asked], pa.binary()),
                })

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                places, strings, which, _, ids = Block(row, length, shares).strings(row["anchors"])
                least, out = _least_of(len(strings), which, ids), []
                order = np.argsort(places, kind="stable")
                edges = np.searchsorted(places[order], np.arange(shares + 1))
                for share in np.nonzero(np.diff(edges))[0]:
                    own = order[edges[share] : edges[share + 1]]
                    part = [strings[i] for i in own.tolist()]
                    out.append({
                        "block": row["block"], "share": int(share), "strings": zstandard.compress(b"".join(part), 1),
                        "sizes": _packed(np.array(list(map(len, part)), np.uint16)), "owners": _packed(least[own]),
                    })
                if out:
                    yield pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("share", pa.int32()), ("strings", pa.binary()), ("sizes", pa.binary()), ("owners", pa.binary())]))

    def cut(batches):
        for batch in batches:
            for n, row in enumerate(batch.drop_columns("rows").to_pylist()):
                block = Block(row, length, shares)
                covered, sizes, spans, kept = _covered(block, row["anchors"], row["windows"]), [], [], []
                for a, b in zip([0, *block.ends.tolist()], block.ends.tolist()):
                    gone = covered[a:b]
                    sizes.append((b - a, int(gone.sum())))
                    spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                    kept.append(block.data[a:b][~gone].tobytes() if sizes[-1][1] else block.text[a:b])
                yield pa.RecordBatch.from_pydict({
                    "row": batch["rows"].slice(n, 1).flatten(), "n_bytes": pa.array([s[0] for s in sizes], pa.int64()), "n_removed": pa.array([s[1] for s in sizes], pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
                })

    per_block = lambda answers, name: answers.groupBy("block").agg(F.collect_list(F.struct(*(c for c in answers.columns if c != "block"))).alias(name))
    asked = blocks.select("block", "ids", "sizes", "texts").mapInArrow(ask, "block long, share int, anchors binary, documents binary")
    anchors = saved(per_block(asked.groupBy("share").applyInArrow(lambda table: _shared_anchors(table, crowd), "block long, share int, state binary"), "anchors"), "repeats-anchors")
    sent = blocks.select("block", "ids", "sizes", "texts").join(anchors, "block").mapInArrow(send, "block long, share int, strings binary, sizes binary, owners binary")
    windows = sent.groupBy("share").applyInArrow(lambda table: _repeated_windows(table, length), "block long, share int, entries binary, owners binary")
    windows = saved(per_block(windows, "windows"), "repeats-windows")
    return blocks.join(anchors, "block", "left").join(windows, "block", "left").mapInArrow(
        cut, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
