"""Building blocks shared by the indicators.

Stage totals are conditional sums in one aggregation (no pivot, no join):
a partial aggregate runs before the shuffle, so a hot entity with many
rows costs no more shuffle than any other.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import percent
from spendlens.schema import COMMITTED, FUNCTION, PAID

EXECUTION_STAGES = {"committed": COMMITTED, "paid": PAID}


def stage_totals(rows: DataFrame, keys: Iterable[str | Column], stages: Mapping[str, str]) -> DataFrame:
    """Sum ``amount`` per key and stage into one column per stage.

    Only rows of the listed stages form groups.  A stage column is NULL when
    the group has no row of that stage with a non-null amount.
    """
    labels = list(stages.values())
    return (
        rows.where(F.col("stage").isin(labels))
        .groupBy(*keys)
        .agg(*[F.sum(F.when(F.col("stage") == label, F.col("amount"))).alias(name) for name, label in stages.items()])
    )


def function_rows(ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Ledger rows classed as functions, optionally of one fiscal year."""
    rows = ledger.where(F.col("account_type") == FUNCTION)
    return rows if year is None else rows.where(F.col("fiscal_year") == F.lit(year))


def execution_rates(ledger: DataFrame, year: int | None, keys: list[str], digits: int | None = 1) -> DataFrame:
    """Committed, paid and ``100 * paid / committed`` per key over function rows."""
    totals = stage_totals(function_rows(ledger, year), keys, EXECUTION_STAGES)
    return totals.withColumn("rate", percent(F.col("paid"), F.col("committed"), digits))


def exact_mean(x: Column, scale: int) -> Column:
    """Mean of values that carry at most ``scale`` decimals, summed exactly.

    The sum runs in decimal so it does not depend on row order or
    partitioning; only the final division is done in double.
    """
    total = F.sum(x.cast(f"decimal(38,{scale})"))
    return total.cast("double") / F.count(x).cast("double")


def positions(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number a small, already limited result 1..n in ``order``.

    Only applied after a top-n limit, so the single window partition holds
    at most n rows.
    """
    return rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def order_keys(*names: str) -> list[Column]:
    """Ascending keys with NULLs last, in code-point order for strings."""
    return [F.col(n).asc_nulls_last() for n in names]
