"""Jobs over the clean ledger: current declarations with repaired spellings."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audit, cleaning, comparisons, standing
from spendlens.operators.deliveries import current_declarations
from spendlens.operators.ledger import typed_lines
from spendlens.operators.peer_groups import peer_groups
from spendlens.plans import defaults
from spendlens.plans.indicators import ledger_of
from spendlens.session import work_path
from spendlens.sources.archives import staged_scan
from spendlens.sources.ledger_store import read_ledger, write_ledger
from spendlens.sources.tables import read_table

log = logging.getLogger(__name__)


def store_clean_ledger(lines: DataFrame, deliveries: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the clean ledger by fiscal year; returns how many values were repaired per column."""
    clean = cleaning.clean_ledger(typed_lines(lines), deliveries, mark_repairs=True)
    repairs = Observation("repairs")
    changed = lambda c: F.count_if(F.col("repaired")[c]).alias(c)
    write_ledger(clean.observe(repairs, *map(changed, cleaning.REPAIRED)).drop("repaired"), out_dir)
    return repairs.get


def clean_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean ledger, report the repairs and return the stored rows."""
    out_dir = out_dir or work_path(spark, "clean-ledger")
    repairs = store_clean_ledger(read_table(spark, tables_dir, "expense_lines"), read_table(spark, tables_dir, "deliveries"), out_dir)
    for column, count in repairs.items():
        log.warning("repaired %s values of %s", count, column)
    return read_ledger(spark, out_dir, cleaning.CLEAN_COLUMNS)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ledger of a data folder, not stored."""
    return cleaning.clean_ledger(typed_lines(read_table(spark, tables_dir, "expense_lines")), read_table(spark, tables_dir, "deliveries"))


def _filings_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filings behind the clean ledger; a filing without lines has no year there."""
    filed = cleaning.current_filings(read_table(spark, tables_dir, "deliveries"))
    return filed.join(read_table(spark, tables_dir, "expense_lines").select("delivery_id").distinct(), "delivery_id", "left_semi")


def function_balance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared function totals that differ from the sum of their parts."""
    return cleaning.function_balance_check(clean_rows(spark, tables_dir))


def like_for_like_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change per function against the year before, over entities that reported both."""
    return comparisons.like_for_like_change(clean_rows(spark, tables_dir))


def structural_patterns_job(spark: SparkSession, tables_dir: str, year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """Lasting patterns per entity, function and indicator (default: all years but the latest, partial one)."""
    if year_from is None or year_to is None:
        first, last = defaults.year_span(_filings_with_lines(spark, tables_dir))
        year_from, year_to = first if year_from is None else year_from, last - 1 if year_to is None else year_to
    return comparisons.structural_patterns(clean_rows(spark, tables_dir), year_from, year_to)


def partial_year_estimate_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Estimated full spending per function of a partial year (default: the latest)."""
    year = defaults.year_span(_filings_with_lines(spark, tables_dir))[1] if year is None else year
    return comparisons.partial_year_estimate(clean_rows(spark, tables_dir), year)


def suspect_amounts_job(spark: SparkSession, tables_dir: str, factor: int = 100) -> DataFrame:
    """Amounts that look mistyped beside the entity's other years."""
    return comparisons.suspect_amounts(clean_rows(spark, tables_dir), factor)


def audit_loaded_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded declaration lines that differ from the original files; files that cannot be compared are logged."""
    archives = read_table(spark, tables_dir, "filed_archives")
    records = staged_scan(archives)
    for row in audit.files_not_compared(records).groupBy("status").count().orderBy("status").collect():
        log.warning("not compared: %s files, %s", row["count"], row["status"])
    return audit.audit_loaded_lines(archives, records, read_table(spark, tables_dir, "expense_lines"))


def figure_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the figures as rectifications arrived."""
    return cleaning.figure_history(ledger_of(spark, tables_dir), read_table(spark, tables_dir, "deliveries"))


def peer_groups_job(spark: SparkSession, tables_dir: str, year: int | None = None, k: int = 8) -> DataFrame:
    """Entities with similar spending profiles (default: the reference year)."""
    year = defaults.reference_year(_filings_with_lines(spark, tables_dir)) if year is None else year
    return peer_groups(clean_rows(spark, tables_dir), year, k)


def comparable_execution_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Entities ranked by budget execution, allowing for what they spend on (default: the reference year)."""
    year = defaults.reference_year(_filings_with_lines(spark, tables_dir)) if year is None else year
    return standing.comparable_execution(clean_rows(spark, tables_dir), year)


def entity_findings_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Per entity and indicator, its most unusual function (default: the reference year)."""
    year = defaults.reference_year(_filings_with_lines(spark, tables_dir)) if year is None else year
    return standing.entity_findings(clean_rows(spark, tables_dir), year)


def real_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of paid money in constant prices per entity and function."""
    deliveries = read_table(spark, tables_dir, "deliveries")
    current = current_declarations(ledger_of(spark, tables_dir), deliveries).drop("entity_code", "fiscal_year")
    filed = cleaning.current_filings(deliveries).select("delivery_id", "entity_code", "fiscal_year")
    return comparisons.real_growth(current.join(filed, "delivery_id"), read_table(spark, tables_dir, "price_index"))
