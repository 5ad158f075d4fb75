"""Repair of label spellings that differ only in case, spacing or accent encoding."""

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import COMMITTED, LIQUIDATED, PAID, PROCESSED, UNPROCESSED

STAGES = (COMMITTED, LIQUIDATED, PAID, UNPROCESSED, PROCESSED)

# "10", "10.301" or "FU10" at the start, then the end or a hyphen.
_LEADING_CODE = r"^([0-9]{2}(?:\.[0-9]{3})?|[Ff][Uu][0-9]{2})(?: ?-|\z)"


def composed(text: Column, in_place: bool = False) -> Column:
    """``text`` in Unicode form NFC.

    Spark has no function for Unicode normalisation, so it runs in Python,
    once for each distinct text of an Arrow batch.  With ``in_place`` no filter
    on the result makes it run earlier, on rows that are not distinct yet.
    """

    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        return pa.array([normalize("NFC", t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    # Spark moves filters below deterministic columns only.
    return (compose.asNondeterministic() if in_place else compose)(text)


def repaired_text(text: Column) -> Column:
    """``text`` in Unicode form NFC, white space runs as one space, ends trimmed; meant for distinct texts."""
    return F.btrim(F.regexp_replace(composed(text, in_place=True), r"[ \t\r\n]+", " "))


def known_stage(repaired: Column) -> Column:
    """The stage label that a repaired text equals ignoring case, else the text itself."""
    lower = F.lower(repaired)
    return F.coalesce(*[F.when(lower == stage.lower(), F.lit(stage)) for stage in STAGES], repaired)


def leading_code(repaired: Column) -> Column:
    """Code at the start of a repaired account: function, subfunction or rest line (``FU10``), else NULL."""
    return F.nullif(F.upper(F.regexp_extract(repaired, _LEADING_CODE, 1)), F.lit(""))
