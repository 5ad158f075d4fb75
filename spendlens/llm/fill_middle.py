"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

Cuts are drawn in characters, but texts are bytes.  Only characters of several
bytes make the two differ, so only these are indexed, by place and excess bytes:
a binary search in the index turns one kind of cut into the other, and where
there are none the cut is its own answer.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1


class Characters:
    """Places of the characters of several bytes in UTF-8 ``data``, with the excess bytes up to each."""

    def __init__(self, data: bytes):
        array = np.frombuffer(data, np.uint8)
        at = np.nonzero(array >= 0xC0)[0] if not data.isascii() else np.zeros(0, np.int64)
        lead = array[at]
        self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))
        self.places = at - np.append(0, self.excess)[: len(at)]
        self.count = len(data) - int(self.excess[-1] if len(at) else 0)

    def byte_of(self, character: int) -> int:
        """Offset of the first byte of ``character``."""
        before = int(np.searchsorted(self.places, character))
        return character + int(self.excess[before - 1] if before else 0)

    def character_of(self, byte: int) -> int:
        """Character that holds ``byte``."""
        before = int(np.searchsorted(self.places + np.append(0, self.excess)[: len(self.places)], byte, "right"))
        return max(byte - int(self.excess[before - 1]), int(self.places[before - 1])) if before else byte


def rearranged(data: bytes, id, seed: int = SEED, percent: int = PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, unit: str = "characters"):
    """``(characters, form, prefix characters, middle characters, output)`` of one text."""
    index = Characters(data)
    digest = sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    if not data or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return index.count, "plain", None, None, data
    if unit == "bytes":
        cuts = sorted(index.character_of(draw % (len(data) + 1)) for draw in draws[:2])
    else:
        cuts = sorted(draw % (index.count + 1) for draw in draws[:2])
    first, last = map(index.byte_of, cuts)
    prefix, middle, suffix = data[:first], data[first:last], data[last:]
    if draws[3] % 100 < suffix_first_percent:
        form, parts = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix)
    else:
        form, parts = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix)
    return index.count, form, cuts[0], cuts[1] - cuts[0], b"".join((*parts, MIDDLE.encode(), middle))


def fill_in_middle(
    text: Column, id: Column, seed: int = SEED, percent: int = PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, unit: str = "characters"
) -> Column:
    """Struct of ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these
    with the suffix first (form ``spm``, else ``psm``).  Cuts are drawn evenly
    over characters, or over bytes and then moved to the start of their
    character.  Everything is drawn from ``seed`` and ``id``, so repeated rows
    come out alike.  Empty and NULL texts and texts that hold a mark stay
    ``plain``, with NULL lengths.  A NULL id draws like an empty one.
    """
    if unit not in ("characters", "bytes"):
        raise ValueError("unit must be characters or bytes")

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def of(texts: pa.Array, ids: pa.Array) -> pa.Array:
        found = [rearranged(t or b"", i, seed, percent, suffix_first_percent, unit) for t, i in zip(texts.cast(pa.large_binary()).to_pylist(), ids.to_pylist())]
        columns = list(zip(*found)) or [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.StructArray.from_arrays([*arrays[:4], arrays[4].cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return of(text, id.cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
