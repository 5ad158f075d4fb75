"""Money paid per inhabitant.

Paid function rows are summed per group and divided by the greatest
population any of the group's rows declares (different deliveries of one
entity-year may declare slightly different populations).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import matches_focus, percent
from spendlens.operators.common import function_rows, order_keys
from spendlens.schema import PAID


def _per_capita_column():
    return F.when(
        F.col("population") != 0, F.col("paid").cast("double") / F.col("population").cast("double")
    ).alias("per_capita")


def paid_per_capita(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Paid, greatest population and paid per inhabitant per key over paid function rows."""
    paid = function_rows(rows).where(F.col("stage") == PAID)
    totals = paid.groupBy(*keys).agg(F.sum("amount").alias("paid"), F.max("population").alias("population"))
    return totals.select(*keys, "paid", "population", _per_capita_column())


def per_capita(ledger: DataFrame, year: int, functions: Sequence[str]) -> DataFrame:
    """Paid per inhabitant per (entity, state, function) for the listed functions."""
    rows = ledger.where((F.col("fiscal_year") == F.lit(year)) & F.col("function_name").isin(list(functions)))
    return paid_per_capita(rows, ["entity", "state", "function_name"])


def per_capita_rank(
    ledger: DataFrame, year: int, functions: Sequence[str], focus: str | None = None
) -> DataFrame:
    """Position of each entity within each function by paid per inhabitant, 1 = lowest.

    The window partitions aggregated rows by function, so each partition
    holds one row per reporting entity.
    """
    rows = ledger.where((F.col("fiscal_year") == F.lit(year)) & F.col("function_name").isin(list(functions)))
    values = paid_per_capita(rows, ["entity", "function_name"])
    by_function = Window.partitionBy("function_name")
    ranked = values.select(
        "entity",
        "function_name",
        "per_capita",
        F.row_number()
        .over(by_function.orderBy(F.col("per_capita").asc_nulls_last(), *order_keys("entity")))
        .cast("int")
        .alias("pos"),
        F.count(F.lit(1)).over(by_function).alias("group_size"),
    )
    return ranked if focus is None else ranked.where(F.col("entity") == F.lit(focus))


def _yearly_values(ledger: DataFrame, year_from: int, year_to: int, functions: Sequence[str]) -> DataFrame:
    rows = ledger.where(F.col("fiscal_year").between(year_from, year_to) & F.col("function_name").isin(list(functions)))
    return paid_per_capita(rows, ["fiscal_year", "entity", "function_name"])


def per_capita_trend(
    ledger: DataFrame, year_from: int, year_to: int, focus: str, functions: Sequence[str], match: str = "equals"
) -> DataFrame:
    """Per year and function: the focus's paid per inhabitant stacked on the all-entity mean.

    ``match='contains'`` gives one focus row for every entity whose name contains ``focus``.
    """
    values = _yearly_values(ledger, year_from, year_to, functions)
    keys = ["fiscal_year", "function_name"]
    means = (
        values.groupBy(*keys)
        .agg(F.avg("per_capita").alias("metric"))
        .where(F.col("metric").isNotNull())
        .select(*keys, F.lit("mean").alias("series"), "metric")
    )
    focus_rows = values.where(matches_focus(F.col("entity"), focus, match)).select(
        *keys, F.lit("focus").alias("series"), F.col("per_capita").alias("metric")
    )
    return means.unionByName(focus_rows)


def per_capita_gap(
    ledger: DataFrame, year_from: int, year_to: int, focus: str, functions: Sequence[str]
) -> DataFrame:
    """Per year and function: focus value, all-entity mean and the percentage gap."""
    values = _yearly_values(ledger, year_from, year_to, functions)
    wide = values.groupBy("fiscal_year", "function_name").agg(
        F.max(F.when(F.col("entity") == F.lit(focus), F.col("per_capita"))).alias("focus_value"),
        F.avg("per_capita").alias("mean_value"),
    )
    gap = F.when(
        F.col("mean_value") != 0,
        F.lit(100.0) * (F.col("focus_value") - F.col("mean_value")) / F.col("mean_value"),
    )
    return wide.where(F.col("mean_value").isNotNull()).select(
        "fiscal_year", "function_name", "focus_value", "mean_value", gap.alias("gap")
    )


def function_growth(ledger: DataFrame) -> DataFrame:
    """Year-over-year growth of paid money per (fiscal_year, entity, function).

    ``paid`` sums paid function rows; ``previous_paid`` is the entity's paid
    money for the function in the year before (NULL when it has none);
    ``growth`` = 100 * (paid - previous_paid) / previous_paid, unrounded,
    NULL when either is NULL or previous_paid is 0.  ``median_growth`` is the
    exact median (linear interpolation) of the non-null growths of all
    entities for that function and year.  Both windows run over aggregated
    rows: one row per year within an entity-function, one row per entity
    within a function-year.
    """
    keys = ["fiscal_year", "entity", "function_name"]
    paid = function_rows(ledger).where(F.col("stage") == PAID).groupBy(*keys).agg(F.sum("amount").alias("paid"))
    series = Window.partitionBy("entity", "function_name").orderBy("fiscal_year")
    previous = F.when(F.lag("fiscal_year").over(series) == F.col("fiscal_year") - 1, F.lag("paid").over(series))
    with_previous = paid.withColumn("previous_paid", previous)
    growth = percent(F.col("paid") - F.col("previous_paid"), F.col("previous_paid"))
    rated = with_previous.withColumn("growth", growth)
    median = F.percentile(F.col("growth"), F.lit(0.5)).over(Window.partitionBy("fiscal_year", "function_name"))
    return rated.select(*keys, "paid", "previous_paid", "growth", median.alias("median_growth"))
