"""Line-level checks on raw declaration rows: bad fields, exact copies, repeated keys."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import parse_amount
from spendlens.functions.numbers import only_digits

REASONS = (
    "account_missing",
    "amount_missing",
    "amount_unparsable",
    "entity_missing",
    "population_unparsable",
    "stage_missing",
    "year_invalid",
)


def _reason_checks(lines: DataFrame) -> dict[str, F.Column]:
    population_digits = F.translate(F.col("population"), ".", "")
    return {
        "account_missing": F.col("account").isNull(),
        "amount_missing": F.col("amount").isNull(),
        "amount_unparsable": F.col("amount").isNotNull() & parse_amount(F.col("amount")).isNull(),
        "entity_missing": F.col("institution").isNull(),
        "population_unparsable": F.col("population").isNull() | ~only_digits(population_digits),
        "stage_missing": F.col("stage").isNull(),
        "year_invalid": ~((F.length("year_folder") == 4) & only_digits(F.col("year_folder"))),
    }


def quarantine_bad_lines(expense_lines: DataFrame) -> DataFrame:
    """Rows failing at least one check, with the sorted list of failed checks.

    Repeated rows are kept as often as they occur.
    """
    checks = _reason_checks(expense_lines)
    failed = functools.reduce(lambda a, b: a | b, checks.values())
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]))
    # Filter first: most rows pass, and only failing rows need their reasons built.
    return expense_lines.where(failed).select("delivery_id", "line_no", reasons.alias("reasons"))


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined rows per failed check."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


def duplicate_lines_report(expense_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once as exact copies, with their number of copies.

    Rows equal in (delivery_id, line_no) are identical in every column, so
    grouping on those two columns finds the copies while shuffling only them.
    """
    return (
        expense_lines.groupBy("delivery_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeated_keys_report(expense_lines: DataFrame) -> DataFrame:
    """(delivery, stage, account) declared under two or more line numbers.

    ``lines`` counts distinct line numbers, so exact copies of a line count
    once.  ``amounts_differ`` tells whether the parsed amounts disagree, a
    NULL amount counting as a value of its own; copies carry the same amount,
    so min, max and the NULL count over all rows answer it without removing
    copies first.  The rows are shuffled once, by delivery: both steps of the
    distinct count (per line, then per key) run where a delivery's lines,
    some thousand at most, have met.
    """
    values = expense_lines.select(
        "delivery_id", "line_no", "stage", "account", parse_amount(F.col("amount")).alias("value")
    )
    grouped = values.repartition("delivery_id").groupBy("delivery_id", "stage", "account").agg(
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    differ = (F.col("low") != F.col("high")) | ((F.col("n_values") > 0) & (F.col("n_values") < F.col("rows")))
    return grouped.where(F.col("lines") >= 2).select(
        "delivery_id", "stage", "account", "lines", F.coalesce(differ, F.lit(False)).alias("amounts_differ")
    )


def store_quarantine(expense_lines: DataFrame, path: str) -> DataFrame:
    """Write the quarantined rows with their reasons to ``path`` and return counts per reason.

    The quarantine table is read back for the counts, so the rows are
    validated once.  ``path`` is replaced only if it is absent, empty or a
    quarantine table written here before.
    """
    from spendlens.sources.ledger_store import replace_table

    spark = expense_lines.sparkSession
    replace_table(quarantine_bad_lines(expense_lines), path)
    return reason_counts(spark.read.parquet(path))


def stage_consistency(ledger: DataFrame) -> DataFrame:
    """Entity-function-years whose stage totals break the order of the spending cycle.

    Money is committed, then liquidated (verified as delivered), then paid,
    so per (fiscal_year, entity, function) paid should not exceed liquidated
    and liquidated should not exceed committed.  One row per group breaking
    either rule, with the totals and the sorted list of broken rules.
    """
    from spendlens.operators.common import function_rows, stage_totals
    from spendlens.schema import COMMITTED, LIQUIDATED, PAID

    stages = {"committed": COMMITTED, "liquidated": LIQUIDATED, "paid": PAID}
    totals = stage_totals(function_rows(ledger), ["fiscal_year", "entity", "function_name"], stages)
    issues = F.array_compact(
        F.array(
            F.when(F.col("liquidated") > F.col("committed"), F.lit("liquidated_above_committed")),
            F.when(F.col("paid") > F.col("liquidated"), F.lit("paid_above_liquidated")),
        )
    )
    return totals.withColumn("issues", issues).where(F.size("issues") > 0)
