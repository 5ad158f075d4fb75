"""Budget execution: how much of the money committed was actually paid.

The execution rate is ``100 * paid / committed`` over function rows.  A
missing stage is NULL (not zero), a zero commitment gives a NULL rate, and
rates above 100 are kept as they are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import matches_focus, percent, round_half_away
from spendlens.operators.common import (
    exact_mean,
    execution_rates,
    function_rows,
    order_keys,
    positions,
    stage_totals,
)
from spendlens.schema import COMMITTED, LIQUIDATED, PAID, PROCESSED, SUBFUNCTION, UNPROCESSED

RATE_COLUMNS = ["committed", "paid", "rate"]


def execution_rate(ledger: DataFrame, year: int) -> DataFrame:
    """Rate per (entity, state, function_name) in one year, rounded to 1 decimal.

    Sorted by rate descending with NULLs last, ties by entity then function.
    """
    keys = ["entity", "state", "function_name"]
    rates = execution_rates(ledger, year, keys)
    return rates.select(*keys, *RATE_COLUMNS).orderBy(
        F.col("rate").desc_nulls_last(), *order_keys("entity", "function_name")
    )


def execution_rate_all_years(ledger: DataFrame) -> DataFrame:
    """:func:`execution_rate` for every fiscal year at once, keyed by year."""
    keys = ["fiscal_year", "entity", "state", "function_name"]
    return execution_rates(ledger, None, keys).select(*keys, *RATE_COLUMNS)


def _entity_rates(ledger: DataFrame, year: int, digits: int | None = 1) -> DataFrame:
    """Non-null rates per (entity, function_name), rounded to ``digits`` if given."""
    rates = execution_rates(ledger, year, ["entity", "function_name"], digits)
    return rates.where(F.col("rate").isNotNull())


def worst_execution(ledger: DataFrame, year: int, n: int = 15) -> DataFrame:
    """The ``n`` lowest non-null rates of a year, numbered 1..n.

    Ties are broken by entity then function name, so the cut is deterministic.
    """
    order = [F.col("rate").asc(), *order_keys("entity", "function_name")]
    top = _entity_rates(ledger, year).orderBy(*order).limit(n)
    return positions(top, order).select("entity", "function_name", *RATE_COLUMNS, F.col("pos").cast("int"))


def entity_overview(ledger: DataFrame, year: int, focus: str) -> DataFrame:
    """One row of headline totals for an entity-year over its function rows.

    Missing sums are 0 and the rate is 0 when nothing was committed, so an
    unknown focus gives a row of zeros.
    """
    rows = function_rows(ledger, year).where(F.col("entity") == F.lit(focus))
    money = "decimal(28,2)"
    totals = rows.agg(
        F.coalesce(F.sum(F.when(F.col("stage") == COMMITTED, F.col("amount"))), F.lit(0).cast(money)).alias(
            "committed_total"
        ),
        F.coalesce(F.sum(F.when(F.col("stage") == PAID, F.col("amount"))), F.lit(0).cast(money)).alias("paid_total"),
    )
    rate = F.when(F.col("committed_total") == 0, F.lit(0.0)).otherwise(
        percent(F.col("paid_total"), F.col("committed_total"))
    )
    return totals.select(
        F.col("committed_total").cast(money), F.col("paid_total").cast(money), rate.alias("rate")
    )


def peer_mean_rates(ledger: DataFrame, year: int) -> DataFrame:
    """Per function: the plain mean of all entities' rounded rates, focus included."""
    return _entity_rates(ledger, year).groupBy("function_name").agg(exact_mean(F.col("rate"), 1).alias("mean_rate"))


def execution_vs_peers(ledger: DataFrame, year: int, focus: str) -> DataFrame:
    """Focus rate beside the all-entity mean, for functions where the focus has a rate."""
    focus_rates = (
        _entity_rates(ledger, year)
        .where(F.col("entity") == F.lit(focus))
        .select("function_name", F.col("rate").alias("focus_rate"))
    )
    return (
        focus_rates.join(peer_mean_rates(ledger, year), on="function_name")
        .select(
            "function_name",
            "focus_rate",
            "mean_rate",
            (F.col("focus_rate") - F.col("mean_rate")).alias("diff"),
        )
        .orderBy("focus_rate")
    )


def execution_vs_peers_all(ledger: DataFrame, year: int, focus: str, match: str = "equals") -> DataFrame:
    """Every function's mean rate, with each matching focus entity's rate beside it.

    Functions no matching entity has a rate for keep one row with NULL focus
    columns.
    """
    rates = _entity_rates(ledger, year)
    means = rates.groupBy("function_name").agg(exact_mean(F.col("rate"), 1).alias("mean_rate"))
    focus_rates = rates.where(matches_focus(F.col("entity"), focus, match)).select(
        "function_name", F.col("entity").alias("focus_entity"), F.col("rate").alias("focus_rate")
    )
    return (
        means.join(focus_rates, on="function_name", how="left")
        .select(
            "function_name",
            "focus_entity",
            "mean_rate",
            "focus_rate",
            (F.col("focus_rate") - F.col("mean_rate")).alias("diff"),
        )
        .orderBy(F.col("diff").asc_nulls_last(), *order_keys("function_name", "focus_entity"))
    )


def subfunction_execution(ledger: DataFrame, year: int, focus: str, function: str) -> DataFrame:
    """Committed, paid and rate per subfunction of one function of one entity-year.

    When none of the subfunctions has a paid row, paid counts as 0 for the
    rate; a single subfunction without a paid row keeps a NULL rate.
    """
    rows = ledger.where(
        (F.col("entity") == F.lit(focus))
        & (F.col("function_name") == F.lit(function))
        & (F.col("fiscal_year") == F.lit(year))
        & (F.col("account_type") == SUBFUNCTION)
    )
    totals = rows.where(F.col("stage").isin(COMMITTED, PAID)).groupBy("subfunction_name").agg(
        F.sum(F.when(F.col("stage") == COMMITTED, F.col("amount"))).alias("committed"),
        F.sum(F.when(F.col("stage") == PAID, F.col("amount"))).alias("paid"),
        F.count(F.when(F.col("stage") == PAID, F.lit(1))).alias("paid_rows"),
    )
    # The rows of one entity's function are bounded by the classification
    # (at most 1,000 subfunction codes), so one window partition is safe.
    any_paid = F.max(F.col("paid_rows")).over(Window.partitionBy()) > 0
    paid_for_rate = F.when(any_paid, F.col("paid")).otherwise(F.lit(0).cast("decimal(28,2)"))
    return totals.select(
        "subfunction_name",
        "committed",
        "paid",
        percent(paid_for_rate, F.col("committed"), 1).alias("rate"),
    )


def function_stage_detail(ledger: DataFrame, year: int, focus: str, function: str, match: str = "equals") -> DataFrame:
    """Amount per (subfunction, stage) of one function, its own total under a NULL subfunction.

    ``match='contains'`` sums every entity whose name contains ``focus``.
    """
    rows = ledger.where(
        matches_focus(F.col("entity"), focus, match)
        & (F.col("function_name") == F.lit(function))
        & (F.col("fiscal_year") == F.lit(year))
        & F.col("stage").isin(COMMITTED, PAID)
    )
    return rows.groupBy("subfunction_name", "stage").agg(F.sum("amount").alias("amount"))


def execution_dispersion(ledger: DataFrame, year: int, min_entities: int = 15) -> DataFrame:
    """Spread of unrounded rates across entities per function, for well-reported functions."""
    rates = _entity_rates(ledger, year, digits=None)
    stats = rates.groupBy("function_name").agg(
        F.count("rate").alias("n_entities"),
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.stddev_samp("rate").alias("std_rate"),
    )
    return stats.where(F.col("n_entities") >= min_entities).select(
        "function_name",
        "n_entities",
        *[round_half_away(F.col(c), 1).alias(c) for c in ("mean_rate", "min_rate", "max_rate", "std_rate")],
    )


def execution_trend(ledger: DataFrame, year_from: int, year_to: int, focus: str, function: str, match: str = "equals") -> DataFrame:
    """A focus entity's committed, paid and rate for one function, per year in a range.

    ``match='contains'`` sums every entity whose name contains ``focus``.
    """
    rows = ledger.where(
        matches_focus(F.col("entity"), focus, match)
        & (F.col("function_name") == F.lit(function))
        & F.col("fiscal_year").between(year_from, year_to)
    )
    return execution_rates(rows, None, ["fiscal_year"]).select("fiscal_year", *RATE_COLUMNS).orderBy("fiscal_year")


def relative_execution_index(ledger: DataFrame, year: int, focus: str, functions: Sequence[str]) -> DataFrame:
    """Focus rate as a percentage of the all-entity mean rate, per listed function.

    Each listed function gives two rows: series ``'focus'`` with the index
    (100 = equal to the mean) and series ``'mean'`` with the constant 100.
    A function nobody has a rate for uses a mean of 1; a focus without a
    rate counts as 0.
    """
    wanted = sorted(set(functions))
    spark = ledger.sparkSession
    listed = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in wanted])).alias("function_name"))
    rates = _entity_rates(ledger, year, digits=None).where(F.col("function_name").isin(wanted))
    per_function = rates.groupBy("function_name").agg(
        F.avg("rate").alias("mean"),
        F.max(F.when(F.col("entity") == F.lit(focus), F.col("rate"))).alias("focus_rate"),
    )
    filled = listed.join(per_function, on="function_name", how="left").select(
        "function_name",
        F.coalesce(F.col("mean"), F.lit(1.0)).alias("mean"),
        F.coalesce(F.col("focus_rate"), F.lit(0.0)).alias("focus_rate"),
    )
    score = F.when(F.col("mean") != 0, F.lit(100.0) * F.col("focus_rate") / F.col("mean"))
    series = F.array(
        F.struct(F.lit("focus").alias("series"), score.alias("score")),
        F.struct(F.lit("mean").alias("series"), F.lit(100.0).alias("score")),
    )
    return filled.select("function_name", F.inline(series))


def unprocessed_totals(ledger: DataFrame, year: int, keys: list[str]) -> DataFrame:
    """Committed and unprocessed payables per key, with their percentage to 1 decimal."""
    totals = stage_totals(function_rows(ledger, year), keys, {"committed": COMMITTED, "unprocessed": UNPROCESSED})
    pct = F.when(F.col("unprocessed").isNotNull(), percent(F.col("unprocessed"), F.col("committed"), 1))
    return totals.withColumn("pct", pct)


def unprocessed_ranking(ledger: DataFrame, year: int, min_committed: float = 1_000_000, n: int = 20) -> DataFrame:
    """Top ``n`` entity-function pairs by unprocessed share of commitments.

    Pairs below the committed minimum are left out; the top ``n`` are taken
    with NULL shares last and only then are NULL shares dropped, so ``pos``
    may skip numbers.
    """
    keys = ["entity", "function_name"]
    order = [F.col("pct").desc_nulls_last(), *order_keys(*keys)]
    eligible = unprocessed_totals(ledger, year, keys).where(F.col("committed") >= F.lit(min_committed))
    top = positions(eligible.orderBy(*order).limit(n), order)
    return top.where(F.col("pct").isNotNull()).select(
        *keys, "committed", "unprocessed", "pct", F.col("pos").cast("int")
    )


def unprocessed_share(ledger: DataFrame, year: int, min_committed: float | None = None) -> DataFrame:
    """Unprocessed share for every (entity, state, function) with positive commitments."""
    keys = ["entity", "state", "function_name"]
    rows = unprocessed_totals(ledger, year, keys).where(F.col("committed") > 0)
    if min_committed is not None:
        rows = rows.where(F.col("committed") >= F.lit(min_committed))
    return rows.select(*keys, "committed", "unprocessed", "pct")


def unprocessed_recurrence(ledger: DataFrame, year: int, min_committed: float = 1_000_000, n: int = 20) -> DataFrame:
    """How many of an entity's functions fall in the unprocessed-payables ranking."""
    ranked = unprocessed_ranking(ledger, year, min_committed, n)
    return ranked.groupBy("entity").agg(
        F.count(F.lit(1)).alias("functions"),
        F.array_sort(F.collect_list("function_name")).alias("function_names"),
    )


def function_panel(ledger: DataFrame) -> DataFrame:
    """Wide panel per (fiscal_year, entity, function) with every stage and indicator.

    The entity-year total for the budget share is a window over aggregated
    rows, whose partitions hold one entity-year's functions (at most 100).
    """
    stages = {
        "committed": COMMITTED,
        "liquidated": LIQUIDATED,
        "paid": PAID,
        "unprocessed": UNPROCESSED,
        "processed": PROCESSED,
    }
    keys = ["fiscal_year", "entity", "function_name"]
    rows = function_rows(ledger).where(F.col("stage").isin(list(stages.values())))
    totals = rows.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("stage") == label, F.col("amount"))).alias(name) for name, label in stages.items()],
        F.max(F.when(F.col("stage") == PAID, F.col("population"))).alias("population"),
    )
    entity_total = F.sum("paid").over(Window.partitionBy("fiscal_year", "entity"))
    return totals.select(
        *keys,
        *stages.keys(),
        percent(F.col("paid"), F.col("committed"), 1).alias("rate"),
        "population",
        F.when(F.col("population") != 0, F.col("paid").cast("double") / F.col("population").cast("double")).alias(
            "per_capita"
        ),
        percent(F.col("paid"), entity_total, 2).alias("share"),
    )


def approx_rate_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of unrounded rates per (fiscal_year, function).

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost
    does not grow with the number of entities; with the default accuracy
    the rank error is at most 0.01% of the group size.
    """
    rates = execution_rates(ledger, None, ["fiscal_year", "entity", "function_name"], digits=None)
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return (
        rates.where(F.col("rate").isNotNull())
        .groupBy("fiscal_year", "function_name")
        .agg(F.count(F.lit(1)).alias("n_entities"), q.alias("q"))
        .select(
            "fiscal_year",
            "function_name",
            "n_entities",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def state_rollup(ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Execution and paid per inhabitant per (fiscal_year, state), summing entities first.

    Per entity and year: committed and paid over function rows, and the
    greatest population its paid function rows declare.  Per state and year:
    reporting entities, summed committed and paid, the rate of the sums
    (1 decimal), summed population, paid per inhabitant over the entities
    whose population is known, and
    beside them the plain mean of the entities' own rounded rates, which
    weighs every entity equally.
    """
    rows = function_rows(ledger, year).where(F.col("stage").isin(COMMITTED, PAID))
    per_entity = rows.groupBy("fiscal_year", "state", "entity").agg(
        F.sum(F.when(F.col("stage") == COMMITTED, F.col("amount"))).alias("committed"),
        F.sum(F.when(F.col("stage") == PAID, F.col("amount"))).alias("paid"),
        F.max(F.when(F.col("stage") == PAID, F.col("population"))).alias("population"),
    )
    per_entity = per_entity.withColumn("entity_rate", percent(F.col("paid"), F.col("committed"), 1))
    totals = per_entity.groupBy("fiscal_year", "state").agg(
        F.count("entity").alias("entities"),
        F.sum("committed").alias("committed"),
        F.sum("paid").alias("paid"),
        F.sum("population").alias("population"),
        F.sum(F.when(F.col("population").isNotNull(), F.col("paid"))).alias("paid_by_counted"),
        exact_mean(F.col("entity_rate"), 1).alias("mean_entity_rate"),
    )
    return totals.select(
        "fiscal_year",
        "state",
        "entities",
        "committed",
        "paid",
        percent(F.col("paid"), F.col("committed"), 1).alias("rate"),
        "population",
        F.when(F.col("population") != 0, F.col("paid_by_counted").cast("double") / F.col("population").cast("double")).alias(
            "per_capita"
        ),
        "mean_entity_rate",
    )


def rank_changes(ledger: DataFrame) -> DataFrame:
    """Each entity's execution-rate rank within its function per year, and the change.

    Rates are the rounded rates of :func:`execution_rate_all_years` keyed by
    (fiscal_year, entity, function_name), NULL rates left out.  ``rank`` is
    1 for the highest rate of the function that year, ties by entity.
    ``previous_rank`` is the rank in the year before (NULL when the entity
    had no rate then) and ``rank_change`` = previous_rank - rank, positive
    when the entity moved up.  Both windows run over aggregated rows: one
    partition per function-year (one row per entity) and one per
    entity-function (one row per year).
    """
    keys = ["fiscal_year", "entity", "function_name"]
    rates = execution_rates(ledger, None, keys).where(F.col("rate").isNotNull())
    by_function_year = Window.partitionBy("fiscal_year", "function_name").orderBy(
        F.col("rate").desc(), F.col("entity").asc_nulls_last()
    )
    ranked = rates.select(*keys, "rate", F.row_number().over(by_function_year).cast("int").alias("rank"))
    by_series = Window.partitionBy("entity", "function_name").orderBy("fiscal_year")
    previous_year = F.lag("fiscal_year").over(by_series)
    previous_rank = F.when(previous_year == F.col("fiscal_year") - 1, F.lag("rank").over(by_series))
    return ranked.select(*keys, "rate", "rank", previous_rank.alias("previous_rank")).withColumn(
        "rank_change", F.col("previous_rank") - F.col("rank")
    )
