"""Language-model scores from an n-gram trie kept in compact, memory-mapped levels.

The first level holds the words with their counts, the second the words that
follow each of them, the third the words that follow each such pair, both with
discounted probabilities quantised to 16 bits.  All are Elias-Fano sequences
(:mod:`spendlens.llm.elias_fano`).  A successor is stored relative to the place
of its context in the level above, so the upper bits lead from a context to its
successors and only the successor's own bits are searched.

Triples seen once tell little about other texts and would fill most of the trie:
their probability goes to the shorter context instead, so all still sum to one.

Tasks count n-grams of the corpus and deal them out by their first word; each
share becomes one file on shared storage.  Scoring tasks map the files instead of
loading them, so memory does not grow with the model.
"""

import json
import mmap
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.llm.elias_fano import build, find
from spendlens.llm.storage import temporary_folder

DISCOUNT = 0.75
CODES = 65535
LOWEST = -12.0
BATCH_WORDS = 1_000_000
# How often three words must stand in a row to be kept.
LEAST_TRIPLES = 2
# Stands after every text and, as a context, before it; no word holds a space.
END = np.uint64(xxh64_intdigest(b" "))
# What is counted in each block of texts, and how it is stored on the way to its share of the trie.
# First what each word has, then each pair, then each triple.
COUNTED = {"words": "<u8", "counts": "<u4", "kinds": "<u4", "followers": "<u4", "together": "<u4", "branches": "<u4", "thirds": "<u4", "times": "<u4"}


def token_hashes(texts: list[bytes | None]):
    """Blocks of texts as (hashes of all tokens, tokens of each text); ASCII letters count as lower case."""
    hashes, sizes, total = [], [], 0
    for text in texts:
        words = (text or b"").lower().split()
        hashes += [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), np.array([END])]
        sizes.append(len(words) + 1)
        total += len(words) + 1
        if total >= BATCH_WORDS:
            yield np.concatenate(hashes), np.array(sizes)
            hashes, sizes, total = [], [], 0
    if sizes:
        yield np.concatenate(hashes), np.array(sizes)


def _successors(places: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Keys of successors: the context's place in its level, then 32 bits of the token's hash.

    These bits only tell the successors of one context apart.
    """
    return (places.astype(np.uint64) << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))


def _encode(p: np.ndarray) -> np.ndarray:
    return np.round((np.log10(np.maximum(p, 10**LOWEST)) / LOWEST) * CODES).astype(np.uint16)


def _decode(codes: np.ndarray) -> np.ndarray:
    return 10 ** (codes.astype(np.float64) * (LOWEST / CODES))


def _total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, the sum of each one's counts, and the place of every given key among them."""
    if not len(keys):
        return keys, counts.astype(np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(first) - 1
    return ordered[first], np.add.reduceat(counts[order].astype(np.int64), np.nonzero(first)[0]), places


def count_ngrams(tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """The arrays of :data:`COUNTED` for a block of texts, each level in the order of the one above."""
    words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # The last token, an end, stands before the first one.
    pairs, pair, together = np.unique(np.roll(place, 1) * len(words) + place, return_inverse=True, return_counts=True)
    context, follower = np.divmod(pairs, len(words))
    # A triple never reaches over the end of a text.
    inner = np.nonzero(tokens != END)[0]
    triples, times = np.unique(pair[inner] * len(words) + place[inner + 1], return_counts=True)
    branch, third = np.divmod(triples, len(words))
    kinds, branches = np.bincount(context, minlength=len(words)), np.bincount(branch, minlength=len(pairs))
    return words, counts, kinds, words[follower], together, branches, words[third], times


def trie_levels(found: dict[str, np.ndarray], shard_bits: int) -> dict[str, np.ndarray]:
    """The arrays of one share of the trie from what :func:`count_ngrams` found in all blocks."""
    words, counts, place = _total(found["words"], found["counts"])
    pairs, together, pair = _total(_successors(np.repeat(place, found["kinds"]), found["followers"]), found["together"])
    triples, times, _ = _total(_successors(np.repeat(pair, found["branches"]), found["thirds"]), found["times"])
    triples, times = triples[times >= LEAST_TRIPLES], times[times >= LEAST_TRIPLES]
    context, branch = (pairs >> np.uint64(32)).astype(np.int64), (triples >> np.uint64(32)).astype(np.int64)
    within = np.uint64((1 << (64 - shard_bits)) - 1)
    levels = {"words": (words & within, 1 << (64 - shard_bits)), "pairs": (pairs, len(words) << 32), "triples": (triples, len(pairs) << 32)}
    arrays = {f"{name}.{k}": v for name, (keys, span) in levels.items() for k, v in build(keys, span).items()}
    arrays["counts"] = counts.astype(np.uint64)
    arrays["rest"] = _encode(DISCOUNT * np.bincount(context, minlength=len(words)) / counts)
    arrays["share"] = _encode((together - DISCOUNT) / counts[context])
    taken = np.bincount(branch, times - DISCOUNT, minlength=len(pairs))
    arrays["pair_rest"] = _encode(1 - taken / together)
    arrays["pair_share"] = _encode((times - DISCOUNT) / together[branch])
    return arrays


# Files of the model that this process used last, by share; later tasks of the process find them here.
_mapped: dict[str, dict[int, dict | None]] = {}


@dataclass
class LanguageModel:
    """Where the trie lies, and the corpus totals: ``tokens`` in all and ``kinds`` of them."""

    folder: str
    shard_bits: int
    layouts: dict[int, str]
    tokens: int
    kinds: int

    def _shard(self, shard: int) -> dict | None:
        if self.folder not in _mapped:
            _mapped.clear()
            _mapped[self.folder] = {}
        shares = _mapped[self.folder]
        if shard not in shares:
            shares[shard] = self._open(json.loads(self.layouts[shard])) if shard in self.layouts else None
        return shares[shard]

    def _open(self, layout: dict) -> dict:
        store, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        path = f"{root}/{layout['file']}"
        if isinstance(store, pyarrow.fs.LocalFileSystem):
            file = open(path, "rb")
        else:
            file = tempfile.TemporaryFile()
            with store.open_input_stream(path, compression=None) as source:
                while block := source.read(1 << 24):
                    file.write(block)
            file.flush()
        with file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arrays = {name: np.frombuffer(data, kind, n, at) for name, kind, n, at in layout["arrays"]}
        level = lambda name: {k.split(".")[1]: v for k, v in arrays.items() if k.startswith(f"{name}.")}
        return {**{k: level(k) for k in ("words", "pairs", "triples")}, **{k: v for k, v in arrays.items() if "." not in k}}

    def _look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count of each token, then its share after one word and the rest of that context, then both after two words."""
        contexts, following = np.roll(tokens, 1), np.roll(tokens, -1)
        count, share, pair_share = np.zeros((3, len(tokens)))
        rest, pair_rest = np.ones((2, len(tokens)))
        shards = (contexts >> np.uint64(64 - self.shard_bits)).astype(np.int64)
        order = np.argsort(shards.astype(np.uint16), kind="stable")
        edges = np.searchsorted(shards[order], np.arange((1 << self.shard_bits) + 1))
        within = np.uint64((1 << (64 - self.shard_bits)) - 1)
        for shard in range(1 << self.shard_bits):
            own = order[edges[shard] : edges[shard + 1]]
            if len(own) and (levels := self._shard(shard)):
                place = find(levels["words"], contexts[own] & within)
                own, place = own[place >= 0], place[place >= 0]
                count[own - 1] = levels["counts"][place]
                rest[own] = _decode(levels["rest"][place])
                pair = find(levels["pairs"], _successors(place, tokens[own]))
                own, pair = own[pair >= 0], pair[pair >= 0]
                share[own] = _decode(levels["share"][pair])
                # The pair is the context of the next token, unless a text ends between them.
                inner = tokens[own] != END
                own, pair = own[inner], pair[inner]
                pair_rest[own + 1] = _decode(levels["pair_rest"][pair])
                triple = find(levels["triples"], _successors(pair, following[own]))
                pair_share[own[triple >= 0] + 1] = _decode(levels["pair_share"][triple[triple >= 0]])
        return count, share, rest, pair_share, pair_rest

    def score(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by word counts and by the whole model."""
        parts = []
        for tokens, sizes in token_hashes(texts):
            # Every token is the next one's context, and the last, an end, is the first one's.
            count, share, rest, pair_share, pair_rest = self._look_up(tokens)
            plain = (count + 1) / (self.tokens + self.kinds + 1)
            first = np.cumsum(sizes) - sizes
            whole = pair_share + pair_rest * (share + rest * plain)
            sums = [np.add.reduceat(x, first) for x in (count > 0, np.log10(plain), np.log10(whole))]
            parts.append(np.array([sizes, *sums]))
        return list(np.concatenate(parts, axis=1)) if parts else [np.zeros(0)] * 4


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the words, pairs and triples of all ``docs`` and store the trie.

    NULL texts are empty; an empty table gives a model that knows no word.  Repeated
    rows count each time, and a text of any length is counted whole.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (2 * parts - 1).bit_length())
    folder = temporary_folder(spark, "language-model")

    def count(batches):
        for batch in batches:
            for tokens, _ in token_hashes(batch.column(0).cast(pa.binary()).to_pylist()):
                found = count_ngrams(tokens)
                edges = np.searchsorted(found[0] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                pair_edges = np.append(0, np.cumsum(found[2]))[edges]
                triple_edges = np.append(0, np.cumsum(found[5]))[pair_edges]
                shares = np.nonzero(np.diff(edges))[0]
                rows = {"shard": pa.array(shares, pa.int32())}
                for (name, kind), array, cuts in zip(COUNTED.items(), found, [edges] * 3 + [pair_edges] * 3 + [triple_edges] * 2):
                    rows[name] = pa.array([array[cuts[i] : cuts[i + 1]].astype(kind).tobytes() for i in shares], pa.binary())
                yield pa.RecordBatch.from_pydict(rows)

    def store(batches):
        shares = {}
        for batch in batches:
            for shard, *found in zip(*(column.to_pylist() for column in batch.columns)):
                for held, part in zip(shares.setdefault(shard, [[] for _ in COUNTED]), found):
                    held.append(part)
        target, root = pyarrow.fs.FileSystem.from_uri(folder)
        for shard in list(shares):
            found = {name: np.frombuffer(b"".join(parts), kind) for parts, (name, kind) in zip(shares.pop(shard), COUNTED.items())}
            arrays = trie_levels(found, bits)
            layout, at, name = [], 0, uuid.uuid4().hex
            with target.open_output_stream(f"{root}/{name}", compression=None) as file:
                for key, array in arrays.items():
                    data = array.tobytes() + bytes(-array.nbytes % 64)
                    layout.append((key, array.dtype.str, len(array), at))
                    file.write(data)
                    at += len(data)
            layout = json.dumps({"file": name, "arrays": layout})
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "layout": [layout], "tokens": [int(arrays["counts"].sum())], "kinds": [len(arrays["counts"])]})

    counted = docs.select(text).mapInArrow(count, ", ".join(["shard int", *(f"{name} binary" for name in COUNTED)]))
    rows = counted.repartition(parts, "shard").mapInArrow(store, "shard int, layout string, tokens long, kinds long").collect()
    return LanguageModel(folder, bits, {row["shard"]: row["layout"] for row in rows}, sum(row["tokens"] for row in rows), sum(row["kinds"] for row in rows))


def model_scores(text: Column, model: LanguageModel) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for a text column."""

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def of(texts: pa.Array) -> pa.Array:
        sizes, known, base, score = model.score(texts.cast(pa.binary()).to_pylist())
        columns = [pa.array(sizes.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base, pa.float64()), pa.array(score, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])

    return of(text)
