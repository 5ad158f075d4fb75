"""SimHash fingerprints of whole texts: one 64-bit value that near copies almost share."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of UTF-8 ``text`` as a signed 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space.  A bit
    is set when it is set in over half the hashes of the shingles, repeats
    included.  A text with fewer words than a shingle is one shingle; one
    without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 100_000):
        block = hashes[start : start + 100_000].astype("<u8").view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])
