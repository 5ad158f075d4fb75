"""One analysis-ready ledger from all filings, and the audit of its declared totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.labels import known_stage, leading_code, repaired_text
from spendlens.operators.common import EXECUTION_STAGES, stage_totals
from spendlens.operators.deliveries import current_deliveries, distinct_deliveries
from spendlens.schema import AGGREGATE, FUNCTION, SUBFUNCTION, UNKNOWN

CLEAN_COLUMNS = [
    "delivery_id", "line_no", "fiscal_year", "entity_code", "entity", "state", "population",
    "stage", "account_code", "account_type", "account", "amount",
]
REPAIRED = ("entity", "stage", "account")


def current_filings(deliveries: DataFrame) -> DataFrame:
    """Entity, state and fiscal year of each entity-year's latest accepted delivery."""
    filed = distinct_deliveries(deliveries).select("delivery_id", "fiscal_year", "entity_code", F.col("institution").alias("entity"), "state")
    return filed.join(current_deliveries(deliveries), "delivery_id", "left_semi")


def clean_ledger(ledger: DataFrame, deliveries: DataFrame, mark_repairs: bool = False) -> DataFrame:
    """Current declarations with entity, stage and account spellings repaired.

    Entity, state and year come from the filing log, the population is the
    greatest that any line of the delivery declares, and all spellings of an
    account code carry one label, the most frequent.  With ``mark_repairs`` the
    column ``repaired`` tells for each of :data:`REPAIRED` whether its text changed.

    Each distinct text is repaired once.  The lines are shuffled once, by
    delivery (one entity's year, some thousand lines at most); copies of a line
    go and the filing's columns come there.
    """
    filings = current_filings(deliveries)
    people = ledger.groupBy("delivery_id").agg(F.max("population").alias("population"))
    stages = _texts(ledger, "stage").select("stage", known_stage(F.col("repaired")).alias("clean_stage"))
    # Stages and accounts come from a list that all declarations share, so their spellings are few.
    lines = ledger.join(F.broadcast(stages), "stage", "left").join(F.broadcast(_account_labels(ledger, filings)), "account", "left")
    columns = ["delivery_id", "line_no", F.col("clean_stage").alias("stage"), "account_code", F.col("label").alias("account"), "amount"]
    if mark_repairs:
        changed = [~F.col("stage").eqNullSafe(F.col("clean_stage")), ~F.col("account").eqNullSafe(F.col("label"))]
        columns += [F.col("entity").alias("given_entity"), changed[0].alias("stage_changed"), changed[1].alias("account_changed")]
    lines = lines.select(*columns).repartition("delivery_id").distinct()
    # Hashing the few filings spares a sort of all lines.
    clean = lines.join(filings.join(people, "delivery_id").hint("shuffle_hash"), "delivery_id")
    marks = F.struct((~F.col("given_entity").eqNullSafe(F.col("entity"))).alias("entity"), F.col("stage_changed").alias("stage"), F.col("account_changed").alias("account"))
    return clean.withColumn("account_type", _account_type(F.col("account"), F.col("account_code"))).select(
        *CLEAN_COLUMNS, *([marks.alias("repaired")] if mark_repairs else [])
    )


def _texts(rows: DataFrame, column: str) -> DataFrame:
    """Every distinct text of a column beside its repaired form."""
    return rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn("repaired", repaired_text(F.col(column)))


def _account_labels(ledger: DataFrame, filings: DataFrame) -> DataFrame:
    """Code and label of every account text in the lines of ``filings``.

    The label of a code is its most frequent repaired text, ties going to the
    greater one; a text without a code is its own label.
    """
    counts = ledger.where("account is not null").groupBy("delivery_id", "account").count().join(filings.select("delivery_id"), "delivery_id", "left_semi")
    texts = counts.groupBy("account").agg(F.sum("count").alias("count")).withColumn("repaired", repaired_text(F.col("account")))
    coded = texts.withColumn("account_code", leading_code(F.col("repaired"))).withColumn("group", F.coalesce("account_code", "repaired"))
    totals = coded.withColumn("count", F.sum("count").over(Window.partitionBy("group", "repaired")))
    usual = F.max(F.struct("count", "repaired")).over(Window.partitionBy("group"))["repaired"]
    return totals.select("account", "account_code", F.when(F.col("account_code").isNull(), F.col("repaired")).otherwise(usual).alias("label"))


def _account_type(account: Column, code: Column) -> Column:
    return (
        F.when(account.isNull(), F.lit(UNKNOWN))
        .when(F.length(code) == 2, F.lit(FUNCTION))
        .when(F.length(code) == 6, F.lit(SUBFUNCTION))
        .otherwise(F.lit(AGGREGATE))
    )


def function_balance_check(clean: DataFrame) -> DataFrame:
    """Functions whose own line differs from the sum of their subfunctions and rest line.

    One row per (delivery, stage, function) with a difference; a side without
    any amount counts as 0.
    """
    own = F.length("account_code") == 2
    digits = F.when(F.length("account_code") == 4, F.substring("account_code", 3, 2)).otherwise(F.substring("account_code", 1, 2))
    money = lambda side: F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    sides = (
        clean.where("account_code is not null and stage is not null")
        .groupBy("delivery_id", "entity_code", "fiscal_year", "stage", digits.alias("function_code"))
        .agg(money(own).alias("declared"), money(~own).alias("parts"))
    )
    return sides.where("declared != parts").withColumn("difference", (F.col("declared") - F.col("parts")).cast("decimal(28,2)"))


def figure_history(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every state of committed and paid money per entity, year and function, with the time it was valid.

    An accepted delivery is in force until the next one of its entity-year;
    of equally late ones the greatest ``delivery_id`` counts.  Deliveries that
    repeat the figures before them start no new state, and while the delivery
    in force lacks a function, the function has no row.  ``valid_to`` is NULL
    for what is still valid.
    """
    year = Window.partitionBy("entity_code", "fiscal_year")
    accepted = distinct_deliveries(deliveries).where("status = 'accepted'")
    last = accepted.groupBy("entity_code", "fiscal_year", F.col("delivered_at").alias("valid_from")).agg(F.max("delivery_id").alias("delivery_id"))
    in_order = year.orderBy("valid_from")
    force = last.withColumns({"valid_to": F.lead("valid_from").over(in_order), "nth": F.row_number().over(in_order)})

    # Only committed and paid money of functions goes on, under short names, before lines are shuffled; the spellings are few.
    label = known_stage(F.col("repaired"))
    stages = _texts(ledger, "stage").select("stage", label.alias("known")).where(F.col("known").isin(*EXECUTION_STAGES.values()))
    functions = _texts(ledger, "account").select("account", leading_code(F.col("repaired")).alias("function_code")).where(F.length("function_code") == 2)
    lines = ledger.drop("function_code").join(F.broadcast(stages), "stage").join(F.broadcast(functions), "account")
    lines = lines.select("delivery_id", "line_no", F.col("known").alias("stage"), "function_code", "amount").repartition("delivery_id").distinct()
    figures = stage_totals(lines, ["delivery_id", "function_code"], EXECUTION_STAGES)

    # Numbered per entity-year, so that a state ends where the next delivery lacks the function.
    function = Window.partitionBy("entity_code", "fiscal_year", "function_code").orderBy("nth")
    same = (F.lag("nth").over(function) == F.col("nth") - 1) & F.lag(F.struct("committed", "paid")).over(function).eqNullSafe(F.struct("committed", "paid"))
    states = figures.join(force, "delivery_id").withColumn("fresh", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    states = states.withColumn("state", F.sum("fresh").over(function))
    first, latest = (lambda c: F.min_by(c, "nth")), (lambda c: F.max_by(c, "nth"))
    return states.groupBy("entity_code", "fiscal_year", "function_code", "state").agg(
        F.min("valid_from").alias("valid_from"), latest("valid_to").alias("valid_to"), first("delivery_id").alias("delivery_id"),
        first("committed").cast("decimal(28,2)").alias("committed"), first("paid").cast("decimal(28,2)").alias("paid"),
    ).drop("state")
