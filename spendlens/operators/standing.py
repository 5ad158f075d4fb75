"""Where each entity stands among all others in one year, measured against medians.

A median hardly moves when a few declarations hold mistyped amounts, which
would pull a mean far away.  The lines are read once: what the comparisons
go through several times is a checkpoint of one row per entity and function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import percent, short_entity_name
from spendlens.operators.common import EXECUTION_STAGES, function_rows, stage_totals
from spendlens.operators.comparisons import NO_DIFFERENCE, indicator_values


def _median(column: str) -> Column:
    """The middle value, or the mean of the middle two."""
    return F.percentile(column, F.lit(0.5))


def _difference(a: Column, b: Column) -> Column:
    """``a - b``, with what only rounding of doubles leaves taken as 0."""
    return F.when(F.abs(a - b) > NO_DIFFERENCE, a - b).when((a - b).isNotNull(), 0.0)


def with_position(rows: DataFrame, value: Column, group: list[str]) -> DataFrame:
    """Add ``pos``: 1 + how many rows of the group have a greater ``value``; near-equal values share a position.

    Values are counted in bands one unit wide, and the bands above are added
    as totals, so that no task sorts a whole group.
    """
    band = [*group, "_band"]
    # Every row counts at its value and asks at the least value that is truly greater.
    marks = F.array(
        F.struct(F.lit(1).alias("_counts"), value.alias("_at")),
        F.struct(F.lit(0).alias("_counts"), (value + NO_DIFFERENCE).alias("_at")),
    )
    marked = rows.select("*", F.inline(marks)).withColumn("_band", F.floor("_at"))
    above = F.sum("_total").over(Window.partitionBy(*group).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1))
    totals = marked.groupBy(*band).agg(F.sum("_counts").alias("_total")).withColumn("_above", F.coalesce(above, F.lit(0)))
    in_band = F.sum("_counts").over(Window.partitionBy(*band).orderBy(F.desc("_at"), "_counts"))
    asked = marked.withColumn("_in_band", in_band).where("_counts = 0").join(totals, band)
    return asked.select(*rows.columns, (1 + F.col("_in_band") + F.col("_above")).alias("pos"))


def comparable_execution(clean: DataFrame, year: int) -> DataFrame:
    """Entities ranked by budget execution after allowing for what they spend on.

    Investment functions are executed less everywhere, so an entity's rate is
    held against ``expected_rate``: what it would be if each of its functions
    were executed at that function's median rate.  ``mix_effect`` is the part
    of its distance to the typical entity that comes from its choice of
    functions, ``execution_effect`` the part that comes from how it executes;
    ``pos`` 1 has the greatest.
    """
    totals = stage_totals(function_rows(clean, year), ["entity_code", "account_code"], EXECUTION_STAGES)
    cells = totals.where("committed > 0 and paid is not null").withColumn("rate", percent(F.col("paid"), F.col("committed"))).checkpoint()
    norms = cells.groupBy("account_code").agg(_median("rate").alias("norm"))
    weight = F.col("committed").cast("double")
    rates = (
        cells.join(norms, "account_code")
        .groupBy("entity_code")
        .agg(percent(F.sum("paid"), F.sum("committed")).alias("rate"), (F.sum(F.col("norm") * weight) / F.sum(weight)).alias("expected_rate"))
    )
    effects = rates.withColumn("typical_rate", rates.agg(_median("rate")).scalar()).withColumns({
        "mix_effect": _difference(F.col("expected_rate"), F.col("typical_rate")),
        "execution_effect": _difference(F.col("rate"), F.col("expected_rate")),
    })
    return with_position(effects, F.col("execution_effect"), [])


def entity_findings(clean: DataFrame, year: int) -> DataFrame:
    """Per entity and indicator, the function where it stands furthest from the typical entity.

    ``typical`` is the median of all entities with a value.  ``gap`` is the
    distance to it in points, or in percent of it for money per inhabitant.
    ``pos`` counts from the lowest of the ``entities`` with a value.
    """
    own = clean.where(F.col("fiscal_year") == year)
    values = indicator_values(own, ["rate", "per_capita", "share", "unprocessed"]).drop("fiscal_year").checkpoint()
    group = ["function_code", "indicator"]
    typical = values.groupBy(*group).agg(_median("value").alias("typical"), F.count("value").alias("entities"))
    points = _difference(F.col("value"), F.col("typical"))
    relative = _difference(F.when(F.col("typical") != 0, 100 * (F.col("value") - F.col("typical")) / F.col("typical")), F.lit(0.0))
    placed = with_position(values, -F.col("value"), group).join(typical, group)
    gaps = placed.withColumn("gap", F.when(F.col("indicator") == "per_capita", relative).otherwise(points)).where("gap is not null")
    # At most 100 functions per entity and indicator.
    greatest = F.max(F.abs("gap")).over(Window.partitionBy("entity_code", "indicator"))
    furthest = gaps.withColumn("greatest", greatest).where(F.abs("gap") >= F.col("greatest") - NO_DIFFERENCE)
    found = ["entity", "function_code", "value", "typical", "gap", "pos", "entities"]
    first = furthest.groupBy("entity_code", "indicator").agg(F.min_by(F.struct(*found), "function_code").alias("found"))
    name = short_entity_name(F.col("found.entity"), keep_state=True)
    return first.select("entity_code", "indicator", name.alias("name"), *[f"found.{c}" for c in found[1:]])
