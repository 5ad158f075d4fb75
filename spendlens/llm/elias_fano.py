"""Elias-Fano sequences: sorted integers in few bits, searched for many values at once.

Each value's low bits are stored as they are; the high bits are a unary bit
string whose zeros separate the values' buckets.  The position of a zero is
found through a directory of zeros per word of the string.
"""

import numpy as np

ONE = np.uint64(1)


def build(values: np.ndarray, span: int) -> dict[str, np.ndarray]:
    """Arrays that store the sorted unsigned ``values``, all below ``span``."""
    low_bits = max(0, (span // max(len(values), 1)).bit_length() - 1)
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    length = len(values) + ((span - 1) >> low_bits) + 2
    bits = np.zeros(-(-length // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    zeros = np.zeros(len(words) + 1, np.uint32)
    np.cumsum(64 - np.bitwise_count(words), out=zeros[1:], dtype=np.uint32)
    low = values & np.uint64((1 << low_bits) - 1)
    return {"low": low.astype(np.uint32 if low_bits <= 32 else np.uint64), "high": words, "zeros": zeros, "low_bits": np.array([low_bits])}


def _zero(parts: dict[str, np.ndarray], nth: np.ndarray) -> np.ndarray:
    """Bit position of the ``nth`` zero (from 0)."""
    zeros = parts["zeros"]
    word = np.searchsorted(zeros, nth.astype(np.uint32), side="right") - 1
    left = nth - zeros[word]
    bits = ~parts["high"][word]
    at = np.zeros(len(nth), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count((bits >> at) & np.uint64((1 << step) - 1))
        beyond = left >= below
        left = left - below * beyond
        at += np.uint64(step) * beyond
    return word * 64 + at.astype(np.int64)


def find(parts: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Position of each of ``values`` in the sequence, -1 where it is missing."""
    if not len(parts["low"]) or not len(values):
        return np.full(len(values), -1)
    low_bits = int(parts["low_bits"][0])
    bucket = (values >> np.uint64(low_bits)).astype(np.int64)
    wanted = (values & np.uint64((1 << low_bits) - 1)).astype(parts["low"].dtype)
    start = np.where(bucket > 0, _zero(parts, np.maximum(bucket - 1, 0)) + 1 - bucket, 0)
    end = _zero(parts, bucket) - bucket
    stop = end.copy()
    open_ = np.nonzero(start < end)[0]
    while len(open_):
        middle = (start[open_] + end[open_]) >> 1
        less = parts["low"][middle] < wanted[open_]
        start[open_[less]] = middle[less] + 1
        end[open_[~less]] = middle[~less]
        open_ = open_[start[open_] < end[open_]]
    found = start < stop
    found[found] = parts["low"][start[found]] == wanted[found]
    return np.where(found, start, -1)
