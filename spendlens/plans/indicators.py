"""Jobs for the execution, unprocessed-payables, per-capita and composition indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import composition, execution, per_capita
from spendlens.operators.deliveries import current_declarations
from spendlens.operators.ledger import load_expense_lines
from spendlens.plans import defaults
from spendlens.schema import LEDGER_COLUMNS
from spendlens.session import checkpoint_root, has_checkpoint_root
from spendlens.sources.ledger_store import has_ledger, read_ledger, store_ledger
from spendlens.sources.tables import read_table


def ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger of a data folder's ``expense_lines`` table.

    The first job over the table parses it and stores the ledger under
    ``spark.checkpoint.dir``; later ones, in any session, read from it only
    the years and columns they need.  A table whose files have changed is parsed
    again.  Where no shared storage is set, every job parses the table.
    """
    lines = read_table(spark, tables_dir, "expense_lines")
    if not has_checkpoint_root(spark):
        return load_expense_lines(lines)
    files = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/expense_lines.parquet")
    state = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)"))).first()[0]
    path = f"{checkpoint_root(spark)}/spendlens/stored-ledgers/{state}"
    if not has_ledger(spark, path):
        store_ledger(lines, path)
    return read_ledger(spark, path, LEDGER_COLUMNS)


def focus_year(ledger, year, focus):
    """Missing ones of year and focus, from one pass."""
    if year is None and focus is None:
        _, last, focus = defaults.span_and_focus(ledger)
        return last - 1, focus
    return (
        defaults.reference_year(ledger) if year is None else year,
        defaults.focus_entity(ledger) if focus is None else focus,
    )


def _focus_span(ledger, year_from, year_to, focus):
    """Missing ones of first year, last year and focus, from one pass."""
    if None in (year_from, year_to) or focus is None:
        first, last, busiest = defaults.span_and_focus(ledger)
        return (
            first if year_from is None else year_from,
            last if year_to is None else year_to,
            busiest if focus is None else focus,
        )
    return year_from, year_to, focus


def execution_rate_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Execution rate per entity and function for a year (default: the reference year)."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.execution_rate(ledger, year)


def execution_rate_all_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution-rate panel over every fiscal year."""
    return execution.execution_rate_all_years(ledger_of(spark, tables_dir))


def worst_execution_job(spark: SparkSession, tables_dir: str, year: int | None = None, n: int = 15) -> DataFrame:
    """The lowest execution rates of the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.worst_execution(ledger, year, n)


def entity_overview_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, focus: str | None = None
) -> DataFrame:
    """Headline totals of the focus entity in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    return execution.entity_overview(ledger, year, focus)


def execution_vs_peers_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, focus: str | None = None
) -> DataFrame:
    """Focus entity's rates against the all-entity mean, per function."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    return execution.execution_vs_peers(ledger, year, focus)


def execution_vs_peers_all_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    focus: str | None = None,
    match: str = "equals",
) -> DataFrame:
    """Mean rate per function with the focus entity's rate, keeping functions it lacks."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    return execution.execution_vs_peers_all(ledger, year, focus, match)


def _drill_down_parameters(ledger, year, focus, function):
    year, focus = focus_year(ledger, year, focus)
    function = defaults.focus_function(ledger, year, focus) if function is None else function
    return year, focus, function


def _function_trend_parameters(ledger, year_from, year_to, focus, function):
    """Span, focus and function of a trend; the default function is that of the ledger's reference year."""
    if function is None:
        first, last, busiest = defaults.span_and_focus(ledger)
        year_from, year_to = first if year_from is None else year_from, last if year_to is None else year_to
        focus = busiest if focus is None else focus
        return year_from, year_to, focus, defaults.focus_function(ledger, last - 1, focus)
    return *_focus_span(ledger, year_from, year_to, focus), function


def subfunction_execution_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    focus: str | None = None,
    function: str | None = None,
) -> DataFrame:
    """Subfunction drill-down of one function of the focus entity."""
    ledger = ledger_of(spark, tables_dir)
    year, focus, function = _drill_down_parameters(ledger, year, focus, function)
    return execution.subfunction_execution(ledger, year, focus, function)


def function_stage_detail_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    focus: str | None = None,
    function: str | None = None,
) -> DataFrame:
    """Amount per subfunction and stage of one function of the focus entity."""
    ledger = ledger_of(spark, tables_dir)
    year, focus, function = _drill_down_parameters(ledger, year, focus, function)
    return execution.function_stage_detail(ledger, year, focus, function)


def execution_dispersion_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, min_entities: int = 15
) -> DataFrame:
    """Spread of execution rates per function in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.execution_dispersion(ledger, year, min_entities)


def execution_trend_job(
    spark: SparkSession,
    tables_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    focus: str | None = None,
    function: str | None = None,
) -> DataFrame:
    """The focus entity's execution of one function over all years."""
    ledger = ledger_of(spark, tables_dir)
    year_from, year_to, focus, function = _function_trend_parameters(ledger, year_from, year_to, focus, function)
    return execution.execution_trend(ledger, year_from, year_to, focus, function)


def relative_execution_index_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    focus: str | None = None,
    functions: list[str] | None = None,
) -> DataFrame:
    """Focus execution index against the mean for every function of the year."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    functions = defaults.function_names(ledger, year) if functions is None else functions
    return execution.relative_execution_index(ledger, year, focus, functions)


def unprocessed_ranking_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    min_committed: float = 1_000_000,
    n: int = 20,
) -> DataFrame:
    """Ranking of unprocessed payables shares in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.unprocessed_ranking(ledger, year, min_committed, n)


def unprocessed_share_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, min_committed: float | None = None
) -> DataFrame:
    """Unprocessed payables share of every entity and function in the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.unprocessed_share(ledger, year, min_committed)


def unprocessed_recurrence_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    min_committed: float = 1_000_000,
    n: int = 20,
) -> DataFrame:
    """Entities that recur in the unprocessed payables ranking, with their functions."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    return execution.unprocessed_recurrence(ledger, year, min_committed, n)


def function_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide per-year, per-entity, per-function panel of stages and indicators."""
    return execution.function_panel(ledger_of(spark, tables_dir))


def approx_rate_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of execution rates per year and function."""
    return execution.approx_rate_quantiles(ledger_of(spark, tables_dir))


def per_capita_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, functions: list[str] | None = None
) -> DataFrame:
    """Paid per inhabitant for every function of the reference year."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    functions = defaults.function_names(ledger, year) if functions is None else functions
    return per_capita.per_capita(ledger, year, functions)


def per_capita_rank_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    functions: list[str] | None = None,
    focus: str | None = None,
) -> DataFrame:
    """Position of every entity per function by paid per inhabitant."""
    ledger = ledger_of(spark, tables_dir)
    year = defaults.reference_year(ledger) if year is None else year
    functions = defaults.function_names(ledger, year) if functions is None else functions
    return per_capita.per_capita_rank(ledger, year, functions, focus)


def _trend_parameters(ledger, year_from, year_to, focus, functions):
    year_from, year_to, focus = _focus_span(ledger, year_from, year_to, focus)
    functions = defaults.function_names(ledger, year_from, year_to) if functions is None else functions
    return year_from, year_to, focus, functions


def per_capita_trend_job(
    spark: SparkSession,
    tables_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    focus: str | None = None,
    functions: list[str] | None = None,
) -> DataFrame:
    """Focus against mean paid per inhabitant, per year and function, over all years."""
    ledger = ledger_of(spark, tables_dir)
    return per_capita.per_capita_trend(ledger, *_trend_parameters(ledger, year_from, year_to, focus, functions))


def per_capita_gap_job(
    spark: SparkSession,
    tables_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    focus: str | None = None,
    functions: list[str] | None = None,
) -> DataFrame:
    """Percentage gap between focus and mean paid per inhabitant, per year and function."""
    ledger = ledger_of(spark, tables_dir)
    return per_capita.per_capita_gap(ledger, *_trend_parameters(ledger, year_from, year_to, focus, functions))


def spend_composition_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, focus: str | None = None, level: int = 2
) -> DataFrame:
    """Split of the focus entity's paid money across subfunctions (level 2) or functions (level 1)."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    return composition.spend_composition(ledger, year, focus, level)


def function_share_job(
    spark: SparkSession, tables_dir: str, year: int | None = None, function: str | None = None
) -> DataFrame:
    """Weight of one function in every entity's paid money."""
    ledger = ledger_of(spark, tables_dir)
    if function is None:
        year, _, function = _drill_down_parameters(ledger, year, None, None)
    year = defaults.reference_year(ledger) if year is None else year
    return composition.function_share(ledger, year, function)


def share_difference_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    function: str | None = None,
    focus: str | None = None,
    other: str | None = None,
) -> DataFrame:
    """Share of one function: the focus entity against the second busiest entity."""
    ledger = ledger_of(spark, tables_dir)
    year, focus, function = _drill_down_parameters(ledger, year, focus, function)
    other = defaults.busiest_entities(ledger, 2)[-1] if other is None else other
    return composition.share_difference(ledger, year, function, focus, other)


def share_trend_job(
    spark: SparkSession,
    tables_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    focus: str | None = None,
    function: str | None = None,
) -> DataFrame:
    """One function's share over all years: the focus entity against the mean."""
    ledger = ledger_of(spark, tables_dir)
    year_from, year_to, focus, function = _function_trend_parameters(ledger, year_from, year_to, focus, function)
    return composition.share_trend(ledger, year_from, year_to, focus, function)


def focus_diagnostic_job(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    focus: str | None = None,
    functions: list[str] | None = None,
) -> DataFrame:
    """Rate, per-capita spending and share of the focus entity beside the means, per function."""
    ledger = ledger_of(spark, tables_dir)
    year, focus = focus_year(ledger, year, focus)
    functions = defaults.function_names(ledger, year) if functions is None else functions
    return composition.focus_diagnostic(ledger, year, focus, functions)


def current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without superseded deliveries and copied lines, so that no money counts twice."""
    return current_declarations(ledger_of(spark, tables_dir), read_table(spark, tables_dir, "deliveries"))


def state_rollup_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Execution and paid per inhabitant per state, every year unless one is given."""
    return execution.state_rollup(current_ledger(spark, tables_dir), year)


def rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution-rate rank per function and year, with the change from the year before."""
    return execution.rank_changes(ledger_of(spark, tables_dir))


def function_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of paid money per entity and function, beside the median growth."""
    return per_capita.function_growth(current_ledger(spark, tables_dir))
