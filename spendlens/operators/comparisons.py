"""Comparisons across years that partial reporting, prices and one-off years do not distort.

All take current declarations, so no money counts twice, and work on one
aggregated row per year, entity and function.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import percent
from spendlens.operators.common import EXECUTION_STAGES, function_rows
from spendlens.schema import PAID, UNPROCESSED

CELL = ["fiscal_year", "entity_code", "function_code"]
NO_DIFFERENCE = 1e-9


def _cells(clean: DataFrame) -> DataFrame:
    """Committed, paid and unprocessed money, population and entity name per year, entity and function."""
    stages = EXECUTION_STAGES | {"unprocessed": UNPROCESSED}
    money = [F.sum(F.when(F.col("stage") == stage, F.col("amount"))).alias(name) for name, stage in stages.items()]
    rows = function_rows(clean).withColumn("function_code", F.col("account_code"))
    return rows.groupBy(*CELL).agg(*money, F.max("population").alias("population"), F.max("entity").alias("entity"))


def like_for_like_change(clean: DataFrame) -> DataFrame:
    """Money and execution rate per function against the year before, over entities that reported both years."""
    cells = _cells(clean)
    reported = cells.select("entity_code", "fiscal_year").distinct()
    both = reported.join(reported.withColumn("fiscal_year", F.col("fiscal_year") + 1), ["entity_code", "fiscal_year"], "left_semi")
    entities = both.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("entities"))
    nothing = F.lit(None).cast("decimal(28,2)")
    now = cells.select(*CELL, "committed", "paid", nothing.alias("committed_before"), nothing.alias("paid_before"))
    before = cells.select((F.col("fiscal_year") + 1).alias("fiscal_year"), *CELL[1:], nothing, nothing, "committed", "paid")
    columns = ["committed", "paid", "committed_before", "paid_before"]
    sums = (
        now.union(before)
        .join(both, ["entity_code", "fiscal_year"], "left_semi")
        .groupBy("fiscal_year", "function_code")
        .agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in columns])
    )
    return sums.join(entities, "fiscal_year").select(
        "fiscal_year", "function_code", "entities", *columns,
        percent(F.col("paid"), F.col("committed"), 1).alias("rate"),
        percent(F.col("paid_before"), F.col("committed_before"), 1).alias("rate_before"),
        percent(F.col("paid") - F.col("paid_before"), F.col("paid_before")).alias("paid_change"),
    )


def partial_year_estimate(clean: DataFrame, year: int) -> DataFrame:
    """Full spending per function of a year that some entities have not reported yet.

    The money they paid the year before is carried on at the growth of the
    entities that reported both years, and added to what is reported.
    """
    rows = function_rows(clean).where(F.col("fiscal_year").isin(year, year - 1))
    in_year = lambda y: F.col("fiscal_year") == y
    reports = rows.groupBy("entity_code").agg(F.bool_or(in_year(year)).alias("now"), F.bool_or(in_year(year - 1)).alias("before"))
    missing = reports.agg(F.count_if(F.col("before") & ~F.col("now")).alias("missing_entities"))
    paid = lambda y: F.coalesce(F.sum(F.when(in_year(y) & (F.col("stage") == PAID), F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    cells = rows.groupBy("entity_code", "account_code").agg(paid(year).alias("paid"), paid(year - 1).alias("paid_before")).join(reports, "entity_code")
    money = lambda condition, column: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("decimal(28,2)")
    both = F.col("now") & F.col("before")
    sums = cells.groupBy(F.col("account_code").alias("function_code")).agg(
        F.sum("paid").cast("decimal(28,2)").alias("reported"),
        money(both, "paid").alias("same"), money(both, "paid_before").alias("same_before"),
        money(~F.col("now"), "paid_before").alias("missing_before"),
    )
    growth = F.when(F.col("same_before") != 0, F.col("same").cast("double") / F.col("same_before").cast("double"))
    estimated = F.when(F.col("missing_before") == 0, F.lit(0.0)).otherwise(F.col("missing_before").cast("double") * F.col("growth"))
    return sums.withColumn("growth", growth).withColumn("estimated", estimated).select(
        "function_code", "reported", "growth", "missing_before", "estimated",
        (F.col("reported").cast("double") + F.col("estimated")).alias("total"),
        missing.scalar().alias("missing_entities"),
    )


def suspect_amounts(clean: DataFrame, factor: int = 100) -> DataFrame:
    """Totals at least ``factor`` times above or below what the entity declares for the account in other years.

    ``usual`` is the median of the other years' totals, of which there must be
    two; only totals above zero count.  A year's total comes from one delivery,
    whose lines have met already, so only totals are shuffled, once, by entity.
    """
    key = ["entity_code", "account_code", "stage"]
    totals = (
        clean.where("account_code is not null and stage is not null")
        .groupBy("delivery_id", *key, "fiscal_year")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
        .where("total > 0")
        .repartition("entity_code")
    )
    # One row per fiscal year in each list.
    series = totals.groupBy(*key).agg(F.collect_list(F.struct("total", "fiscal_year", "delivery_id")).alias("years")).where(F.size("years") > 2)
    # A median lies between the least and the greatest total, so most series hold nothing to compare.
    series = series.where(F.array_max("years")["total"] >= factor * F.array_min("years")["total"])
    one = series.select(*key, "years", F.explode("years").alias("one")).select(*key, "years", "one.*")
    others = F.array_sort(F.transform(F.filter("years", lambda y: y["fiscal_year"] != F.col("fiscal_year")), lambda y: y["total"]))
    middle = lambda i: F.element_at("others", i.cast("int"))
    one = one.withColumn("others", others).withColumn("twice", middle(F.floor((F.size("others") + 1) / 2)) + middle(F.floor(F.size("others") / 2) + 1))
    far = (2 * F.col("total") >= factor * F.col("twice")) | (2 * factor * F.col("total") <= F.col("twice"))
    usual = F.col("twice").cast("double") / 2
    return one.where(far).select(
        "entity_code", "fiscal_year", "account_code", "stage", "delivery_id", "total", usual.alias("usual"), (F.col("total").cast("double") / usual).alias("ratio")
    )


def indicator_values(clean: DataFrame, indicators: list[str]) -> DataFrame:
    """One row per year, entity, function and indicator that has a value.

    ``rate`` and ``unprocessed`` are percentages of the committed money,
    ``per_capita`` is paid money per inhabitant and ``share`` the function's
    percentage of all the entity paid that year.
    """
    budget = F.sum("paid").over(Window.partitionBy("fiscal_year", "entity_code"))
    formulas = {
        "rate": percent(F.col("paid"), F.col("committed"), 1),
        "per_capita": F.when(F.col("population") != 0, F.col("paid").cast("double") / F.col("population")),
        "share": percent(F.col("paid"), budget, 2),
        "unprocessed": percent(F.col("unprocessed"), F.col("committed"), 1),
    }
    ids = [*CELL, "entity"]
    wide = _cells(clean).select(*ids, *[formulas[name].alias(name) for name in indicators])
    return wide.unpivot(ids, indicators, "indicator", "value").where("value is not null")


def structural_patterns(clean: DataFrame, year_from: int, year_to: int) -> DataFrame:
    """Whether an entity's rate, spending per inhabitant and budget weight always lie above or below the mean.

    One row per entity, function and indicator with a value in the years
    given; ``pattern`` is ``above``, ``below`` or ``mixed``.
    """
    values = indicator_values(clean.where(F.col("fiscal_year").between(year_from, year_to)), ["rate", "per_capita", "share"])
    group = ["fiscal_year", "function_code", "indicator"]
    means = values.groupBy(*group).agg(F.avg("value").alias("mean"))
    diff = F.col("value") - F.col("mean")
    compared = values.join(means, group).withColumn("diff", F.when(F.abs(diff) > NO_DIFFERENCE, diff).otherwise(0.0))
    found = compared.groupBy("entity_code", "function_code", "indicator").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("diff").alias("min_diff"), F.max("diff").alias("max_diff"),
    )
    return found.withColumn("pattern", F.when(F.col("min_diff") > 0, "above").when(F.col("max_diff") < 0, "below").otherwise("mixed"))


def real_growth(current: DataFrame, prices: DataFrame) -> DataFrame:
    """Growth of paid money in constant prices, beside the median of all entities.

    ``current`` holds current declarations with the filing log's entity code
    and year; a year's price level is the mean of its index values.
    """
    keys = ["entity_code", "function_name", "fiscal_year"]
    paid = function_rows(current).where(F.col("stage") == PAID).groupBy(*keys).agg(F.sum("amount").alias("paid"))
    levels = prices.groupBy("fiscal_year").agg(F.avg("index_value").alias("year_index"))
    series = Window.partitionBy("entity_code", "function_name").orderBy("fiscal_year")
    real = F.when(F.col("year_index") != 0, F.col("paid").cast("double") / F.col("year_index"))
    before = F.when(F.lag("fiscal_year").over(series) == F.col("fiscal_year") - 1, F.lag("real").over(series))
    grown = (
        paid.join(levels, "fiscal_year", "left")
        .withColumn("real", real)
        .withColumn("before", before)
        .withColumn("real_growth", F.when(F.col("before") != 0, 100 * (F.col("real") / F.col("before") - 1)))
    )
    median = F.percentile("real_growth", F.lit(0.5)).over(Window.partitionBy("fiscal_year", "function_name"))
    return grown.select(*keys, "paid", "year_index", "real_growth", median.alias("median_growth"))
