"""Data-derived default parameters for the indicator jobs.

Each default is a single small aggregate brought back to the driver (one
value, or at most one label per two-digit function code).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.schema import COMMITTED, FUNCTION, PAID


class EmptyLedger(ValueError):
    """The ledger has no row a default parameter could be derived from."""


def reference_year(ledger: DataFrame) -> int:
    """Latest fiscal year minus one (the latest is assumed partial)."""
    latest = ledger.agg(F.max("fiscal_year")).first()[0]
    if latest is None:
        raise EmptyLedger("no fiscal year in the ledger; pass the year explicitly")
    return latest - 1


def year_span(ledger: DataFrame) -> tuple[int, int]:
    """Least and greatest fiscal year of the ledger."""
    row = ledger.agg(F.min("fiscal_year"), F.max("fiscal_year")).first()
    if row[0] is None:
        raise EmptyLedger("no fiscal year in the ledger; pass the years explicitly")
    return row[0], row[1]


def span_and_focus(ledger: DataFrame) -> tuple[int, int, str]:
    """Least and greatest fiscal year and the default focus entity, from one pass over two columns."""
    counts = ledger.groupBy("fiscal_year", "entity").agg(F.count(F.lit(1)).alias("n"))
    per_entity = counts.groupBy("entity").agg(F.sum("n").alias("n"), F.min("fiscal_year").alias("first"), F.max("fiscal_year").alias("last"))
    # The least of (-rows, name) is the busiest entity, ties by name.
    busiest = F.min(F.when(F.col("entity").isNotNull(), F.struct((-F.col("n")).alias("order"), "entity")))
    row = per_entity.agg(F.min("first").alias("first"), F.max("last").alias("last"), busiest.alias("busiest")).first()
    if row["last"] is None or row["busiest"] is None:
        raise EmptyLedger("no fiscal year or no entity in the ledger; pass the years and the focus explicitly")
    return row["first"], row["last"], row["busiest"]["entity"]


def busiest_entities(ledger: DataFrame, k: int = 2) -> list[str]:
    """The ``k`` entities with the most ledger rows, ties by name."""
    rows = (
        ledger.where(F.col("entity").isNotNull())
        .groupBy("entity")
        .count()
        .orderBy(F.col("count").desc(), F.col("entity").asc())
        .limit(k)
        .collect()
    )
    return [r["entity"] for r in rows]


def focus_entity(ledger: DataFrame) -> str:
    """Default focus: the entity with the most ledger rows."""
    busiest = busiest_entities(ledger, 1)
    if not busiest:
        raise EmptyLedger("no entity in the ledger; pass the focus explicitly")
    return busiest[0]


def focus_function(ledger: DataFrame, year: int, focus: str) -> str:
    """Default drill-down function: the focus's least function name with committed or paid rows."""
    row = (
        ledger.where(
            (F.col("account_type") == FUNCTION)
            & (F.col("fiscal_year") == F.lit(year))
            & (F.col("entity") == F.lit(focus))
            & F.col("stage").isin(COMMITTED, PAID)
        )
        .agg(F.min("function_name"))
        .first()
    )
    return row[0]


def function_names(ledger: DataFrame, year_from: int, year_to: int | None = None) -> list[str]:
    """Every function name of function rows in a year range (at most one per code)."""
    year_to = year_from if year_to is None else year_to
    rows = (
        ledger.where((F.col("account_type") == FUNCTION) & F.col("fiscal_year").between(year_from, year_to))
        .select("function_name")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows if r[0] is not None)
