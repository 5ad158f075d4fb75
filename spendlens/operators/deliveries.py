"""The filing log: deliveries, rectifications, lateness and the current declaration.

Rows of ``deliveries`` that share a ``delivery_id`` are copies of one filing
event, so every operator first keeps one row per ``delivery_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery event.

    Repeated events of a ``delivery_id`` are identical copies, so a plain
    ``distinct`` removes them; it runs as a hash aggregate on every column,
    cheaper than keeping the first of each ``delivery_id``.
    """
    return deliveries.distinct()


def delivery_history(deliveries: DataFrame) -> DataFrame:
    """Per (entity_code, fiscal_year): deliveries, rectifications, first/last filing, current one."""
    latest_accepted = F.max(F.when(F.col("status") == "accepted", F.struct("delivered_at", "delivery_id")))
    return (
        distinct_deliveries(deliveries)
        .groupBy("entity_code", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("kind") == "rectification", F.lit(1))).alias("rectifications"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
            latest_accepted.getField("delivery_id").alias("current_delivery"),
        )
    )


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """``delivery_id`` of the latest accepted delivery per (entity_code, fiscal_year).

    A max over (delivered_at, delivery_id) structs aggregates partially
    before the shuffle, so an entity with many rectifications adds no skew.
    """
    accepted = distinct_deliveries(deliveries).where(F.col("status") == "accepted")
    return (
        accepted.groupBy("entity_code", "fiscal_year")
        .agg(F.max(F.struct("delivered_at", "delivery_id")).getField("delivery_id").alias("delivery_id"))
        .select("delivery_id")
    )


def late_deliveries(deliveries: DataFrame, deadline_month: int = 4, deadline_day: int = 30) -> DataFrame:
    """Deliveries filed after the deadline of their fiscal year, with whole days late.

    The deadline of fiscal year Y is the given month and day of Y+1 at
    23:59:59.999999 UTC.
    """
    deadline = F.make_timestamp(
        F.col("fiscal_year") + 1,
        F.lit(deadline_month),
        F.lit(deadline_day),
        F.lit(23),
        F.lit(59),
        F.lit(59.999999).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    micros_late = F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("deadline"))
    return (
        distinct_deliveries(deliveries)
        .withColumn("deadline", deadline)
        .where(F.col("delivered_at") > F.col("deadline"))
        .select(
            "delivery_id",
            "entity_code",
            "fiscal_year",
            "kind",
            "delivered_at",
            F.floor(micros_late / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        )
    )


def delivery_reconciliation(deliveries: DataFrame, expense_lines: DataFrame) -> DataFrame:
    """Deliveries without lines (``no_lines``) and lines of unlisted deliveries (``not_listed``)."""
    listed = deliveries.select("delivery_id").distinct().withColumn("listed", F.lit(True))
    lines = expense_lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))
    issue = F.when(F.col("lines").isNull(), "no_lines").when(F.col("listed").isNull(), "not_listed")
    both = listed.join(lines, on="delivery_id", how="full_outer").withColumn("issue", issue)
    return both.where(F.col("issue").isNotNull()).select("delivery_id", "issue", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def current_declarations(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Ledger rows of each entity-year's latest accepted delivery, one per (delivery_id, line_no).

    Lines repeated under one (delivery_id, line_no) are identical copies, so
    ``distinct`` keeps one of each.  A delivery's lines, some thousand at most,
    meet in one task, which finds both: the join and ``distinct`` share a shuffle.
    """
    current = ledger.join(current_deliveries(deliveries), on="delivery_id", how="left_semi")
    return current.repartition("delivery_id").distinct()


def merge_current_declarations(new_rows: DataFrame, deliveries: DataFrame, store_path: str) -> DataFrame:
    """Upsert ledger rows into the stored current ledger, keeping only current deliveries.

    A fiscal year is judged again if it has new rows or if a delivery stored
    for it is no longer current.  Its stored and new rows are reduced to each
    entity-year's latest accepted delivery and become the year's new version;
    other years are not touched.  Rows are compared without function names,
    which are looked up on reading from the labels of all rows ever merged.
    Returns the stored ledger as read back.
    """
    from spendlens.operators.ledger import label_candidates
    from spendlens.schema import LABEL_COLUMNS
    from spendlens.sources.ledger_store import has_ledger, read_ledger, read_rows, write_ledger

    spark, columns = new_rows.sparkSession, new_rows.columns
    rows, labels = new_rows.drop(*LABEL_COLUMNS), label_candidates(new_rows)
    if not has_ledger(spark, store_path):
        write_ledger(current_declarations(rows, deliveries), store_path, labels=labels)
        return read_ledger(spark, store_path, columns)
    stored = read_rows(spark, store_path).select(*rows.columns)
    replaced = stored.select("fiscal_year", "delivery_id").distinct().join(current_deliveries(deliveries), "delivery_id", "left_anti")
    years = rows.select("fiscal_year").union(replaced.select("fiscal_year")).distinct().toDF("year")
    # One row per fiscal year.
    judged = [row["year"] for row in years.collect()]
    touched = F.lit(False)
    for year in judged:
        touched = touched | F.col("fiscal_year").eqNullSafe(F.lit(year))
    current = current_declarations(stored.where(touched).unionByName(rows), deliveries)
    write_ledger(current, store_path, years=judged, labels=labels)
    return read_ledger(spark, store_path, columns)


def current_execution_rate(ledger: DataFrame, deliveries: DataFrame, year: int) -> DataFrame:
    """Execution rate over each entity-year's current declaration only.

    Superseded deliveries, unaccepted or unlisted ones and exact copies of a
    line are left out before summing, so an entity that re-delivered its
    declaration is not counted several times.
    """
    from spendlens.operators.execution import execution_rate

    current = current_declarations(ledger.where(F.col("fiscal_year") == F.lit(year)), deliveries)
    return execution_rate(current, year)


def rectification_changes(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How the current declaration of an entity-year differs from its first accepted one.

    One row per (entity_code, fiscal_year) with two or more accepted
    deliveries: the first and the current delivery, and committed and paid
    money over function rows in each (copies of a line counted once), with
    the change from first to current.
    """
    from spendlens.operators.common import EXECUTION_STAGES, function_rows, stage_totals

    accepted = distinct_deliveries(deliveries).where(F.col("status") == "accepted")
    order = F.struct("delivered_at", "delivery_id")
    pairs = (
        accepted.groupBy("entity_code", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("accepted_deliveries"),
            F.min(order).getField("delivery_id").alias("first_delivery"),
            F.max(order).getField("delivery_id").alias("current_delivery"),
        )
        .where(F.col("accepted_deliveries") >= 2)
    )
    # Most deliveries have no second one; their lines go before copies are looked for.
    compared = pairs.select(F.explode(F.array("first_delivery", "current_delivery")).alias("delivery_id"))
    lines = function_rows(ledger).select("delivery_id", "line_no", "stage", "amount").join(compared, "delivery_id", "left_semi").distinct()
    per_delivery = stage_totals(lines, ["delivery_id"], EXECUTION_STAGES)
    first = per_delivery.select(
        F.col("delivery_id").alias("first_delivery"),
        F.col("committed").alias("committed_first"),
        F.col("paid").alias("paid_first"),
    )
    current = per_delivery.select(
        F.col("delivery_id").alias("current_delivery"),
        F.col("committed").alias("committed_current"),
        F.col("paid").alias("paid_current"),
    )
    return (
        pairs.join(first, on="first_delivery", how="left")
        .join(current, on="current_delivery", how="left")
        .select(
            "entity_code",
            "fiscal_year",
            "accepted_deliveries",
            "first_delivery",
            "current_delivery",
            "committed_first",
            "committed_current",
            (F.col("committed_current") - F.col("committed_first")).alias("committed_change"),
            "paid_first",
            "paid_current",
            (F.col("paid_current") - F.col("paid_first")).alias("paid_change"),
        )
    )
