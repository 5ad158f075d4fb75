"""Jobs for reporting coverage, ledger profile, hierarchy checks and line validation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import accounts, deliveries, ledger as ledger_ops, quality, validation
from spendlens.plans import defaults
from spendlens.plans.indicators import focus_year, ledger_of
from spendlens.session import work_path
from spendlens.sources.tables import read_table

log = logging.getLogger(__name__)


def completeness_by_year_job(spark: SparkSession, tables_dir: str, expected: int = 26) -> DataFrame:
    """Reporting entities per fiscal year against the expected number."""
    return quality.completeness_by_year(ledger_of(spark, tables_dir), expected)


def approx_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of reporting entities per fiscal year."""
    return quality.approx_completeness(ledger_of(spark, tables_dir))


def missing_entities_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Entities absent from the latest, partial fiscal year (default)."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.year_span(ledger)[1] if year is None else year
    return quality.missing_entities(ledger, year)


def dimension_values_job(
    spark: SparkSession, tables_dir: str, year_from: int | None = None, year_to: int | None = None
) -> DataFrame:
    """Selectable values of every dimension over the whole year span."""
    ledger = ledger_of(spark, tables_dir)
    if year_from is None or year_to is None:
        first, last = defaults.year_span(ledger)
        year_from, year_to = first if year_from is None else year_from, last if year_to is None else year_to
    return quality.dimension_values(ledger, year_from, year_to)


def hierarchy_pairs_job(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Every (function, subfunction) label pair found in the data."""
    return quality.hierarchy_pairs(ledger_of(spark, tables_dir), limit)


def aggregate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account labels classed as aggregates."""
    return quality.aggregate_accounts(ledger_of(spark, tables_dir))


def ledger_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fiscal year and in total."""
    return quality.ledger_profile(ledger_of(spark, tables_dir))


def reference_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default analysis year."""
    return quality.reference_year(ledger_of(spark, tables_dir))


def intra_budget_top_job(spark: SparkSession, tables_dir: str, year: int | None = None, n: int = 10) -> DataFrame:
    """Entities paying the most between bodies of the same government in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return quality.intra_budget_top(ledger, year, n)


def intra_budget_split_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, focus: str | None = None, match: str = "equals"
) -> DataFrame:
    """Intra-budget against other paid money for the focus entity in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    return quality.intra_budget_split(ledger, year, focus, match)


def reporting_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of reported years and the gaps inside it, per entity."""
    return quality.reporting_matrix(ledger_of(spark, tables_dir))


def population_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-years declaring different populations."""
    return quality.population_conflicts(ledger_of(spark, tables_dir))


def load_expense_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the ledger of a data folder, write it by fiscal year and return it as read back."""
    from spendlens.plans.ingest import write_ledger_job

    return write_ledger_job(spark, tables_dir, out_dir)


def attach_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, function code and names of every distinct account."""
    return ledger_ops.account_hierarchy(ledger_of(spark, tables_dir))


def label_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function codes with several labels and the one kept."""
    return ledger_ops.label_conflicts(ledger_of(spark, tables_dir))


def orphan_subfunctions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subfunction accounts whose function never appears."""
    return ledger_ops.orphan_subfunctions(ledger_of(spark, tables_dir))


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "expense_lines")


def parse_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount text beside its parsed value."""
    return accounts.parsed_amounts(_lines(spark, tables_dir))


def classify_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every distinct account label."""
    return accounts.account_classes(_lines(spark, tables_dir))


def function_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function code of every distinct account label."""
    return accounts.account_function_codes(_lines(spark, tables_dir))


def short_entity_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of every distinct institution."""
    return accounts.short_names(_lines(spark, tables_dir))


def tag_focus_job(
    spark: SparkSession, tables_dir: str, focus: str | None = None, other: str | None = None, match: str = "equals"
) -> DataFrame:
    """Focus, comparison and other labels; defaults are the two busiest entities."""
    if focus is None or other is None:
        busiest = defaults.busiest_entities(ledger_of(spark, tables_dir), 2)
        focus = busiest[0] if focus is None else focus
        other = busiest[-1] if other is None else other
    return accounts.tag_focus(_lines(spark, tables_dir), focus, other, match)


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declaration rows failing a check, with their reasons, written to their own table.

    The counts per reason are logged; the returned rows are the stored table.
    """
    out_dir = out_dir or work_path(spark, "quarantine")
    counts = validation.store_quarantine(_lines(spark, tables_dir), out_dir)
    for row in counts.orderBy("reason").collect():
        log.warning("quarantined %s rows: %s", row["count"], row["reason"])
    return spark.read.parquet(out_dir)


def duplicate_lines_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once as exact copies."""
    return validation.duplicate_lines_report(_lines(spark, tables_dir))


def repeated_keys_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts declared twice for one stage within a delivery."""
    return validation.repeated_keys_report(_lines(spark, tables_dir))


def _deliveries(spark, tables_dir):
    return read_table(spark, tables_dir, "deliveries")


def delivery_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, rectifications and current delivery per entity-year."""
    return deliveries.delivery_history(_deliveries(spark, tables_dir))


def late_deliveries_job(spark: SparkSession, tables_dir: str, deadline_month: int = 4, deadline_day: int = 30) -> DataFrame:
    """Deliveries filed after 30 April of the following year (default deadline)."""
    return deliveries.late_deliveries(_deliveries(spark, tables_dir), deadline_month, deadline_day)


def delivery_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing log against received lines."""
    return deliveries.delivery_reconciliation(_deliveries(spark, tables_dir), _lines(spark, tables_dir))


def current_declarations_job(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the ledger into a stored current ledger: latest accepted delivery per entity-year."""
    store_path = store_path or work_path(spark, "current")
    return deliveries.merge_current_declarations(ledger_of(spark, tables_dir), _deliveries(spark, tables_dir), store_path)


def current_execution_rate_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Execution rate of the reference year over current declarations only."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return deliveries.current_execution_rate(ledger, _deliveries(spark, tables_dir), year)


def rectification_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed and paid money of the first and the current accepted delivery per entity-year."""
    return deliveries.rectification_changes(ledger_of(spark, tables_dir), _deliveries(spark, tables_dir))


def stage_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-function-years paying more than liquidated or liquidating more than committed."""
    return validation.stage_consistency(ledger_of(spark, tables_dir))


def entity_profile_job(spark: SparkSession, tables_dir: str, focus: str | None = None) -> DataFrame:
    """What the focus entity (default: the busiest) declared in each fiscal year."""
    ledger = ledger_of(spark, tables_dir)
    focus = defaults.focus_entity(ledger) if focus is None else focus
    return quality.entity_profile(ledger, focus)
