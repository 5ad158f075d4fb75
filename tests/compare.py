"""Order-insensitive comparison of Spark results with reference rows."""

import datetime
import math
import os
from decimal import Decimal

import duckdb


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits=6):
    """Rows as sortable tuples, doubles rounded to ``digits``."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, reference_rows, digits=6):
    left = normalise([tuple(r) for r in spark_rows], digits)
    right = normalise([tuple(r) for r in reference_rows], digits)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"{a} != {b}"


def duckdb_over(tables_dir: str, names=("expense_lines", "deliveries", "declaration_archives", "price_index")):
    """A DuckDB connection with the source tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
