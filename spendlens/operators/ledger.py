"""Build the typed, classified ledger from extracted declaration rows.

The ledger is in long form: one amount per declaration line, with the stage
of the spending cycle and the account it was declared under.  Functions,
subfunctions and total lines share the ``account`` column, so every
indicator first filters on ``account_type``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import account_code, account_type_of, amount_of, amount_text, function_code_of, parse_digits
from spendlens.schema import FUNCTION, LEDGER_COLUMNS, SUBFUNCTION


def typed_lines(expense_lines: DataFrame) -> DataFrame:
    """Type and classify raw declaration rows; one output row per input row.

    Text columns are kept exactly as given (no trimming, case folding or
    Unicode normalisation).  ``population`` and ``amount`` are parsed from
    their locale-formatted text, ``fiscal_year`` comes from the folder name.
    """
    staged = expense_lines.select(
        "delivery_id",
        "line_no",
        F.col("year_folder").try_cast("int").alias("fiscal_year"),
        F.col("institution").alias("entity"),
        "entity_code",
        "state",
        parse_digits(F.col("population")).alias("population"),
        "stage",
        "account",
        amount_text(F.col("amount")).alias("amount"),
        account_code(F.col("account")).alias("code"),
    )
    return _classified(staged)


def _classified(staged: DataFrame) -> DataFrame:
    """Replace the staged ``code`` column by ``account_type`` and ``function_code``, the amount's text by its value."""
    columns = [amount_of(F.col(c)).alias(c) if c == "amount" else c for c in staged.columns if c != "code"]
    return staged.select(
        *columns,
        account_type_of(F.col("account"), F.col("code")).alias("account_type"),
        function_code_of(F.col("code")).alias("function_code"),
    )


def label_candidates(rows: DataFrame, text: str = "account") -> DataFrame:
    """Labels of each function code with the first year each appears in.

    These are the distinct account texts of function rows over all years and
    entities, or with ``text`` the function names the rows carry.
    """
    named = rows.where(F.col("account_type") == FUNCTION) if text == "account" else rows.where(F.col(text).isNotNull())
    return named.groupBy("function_code", F.col(text).alias("label")).agg(F.min("fiscal_year").alias("first_year"))


def kept_labels(candidates: DataFrame) -> DataFrame:
    """One label per function code: ``(function_code, function_name)``.

    A code keeps the label first seen latest, ties going to the greatest
    text.  The result has at most 100 rows (two-digit codes), so it is safe
    to broadcast.
    """
    latest = F.max(F.struct("first_year", "label")).getField("label")
    return candidates.groupBy("function_code").agg(latest.alias("function_name"))


def function_labels(rows: DataFrame) -> DataFrame:
    """The label that each function code keeps over all ``rows``."""
    return kept_labels(label_candidates(rows))


def attach_hierarchy(rows: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Add ``function_name`` and ``subfunction_name`` to typed rows.

    Rows link to their function's label by code, not by text, because one
    subfunction code can sit under several functions.  Subfunctions whose
    function never appears as a function row keep a NULL ``function_name``.
    ``labels`` defaults to :func:`function_labels` over ``rows`` itself.
    """
    if labels is None:
        labels = function_labels(rows)
    joined = rows.join(F.broadcast(labels), on="function_code", how="left")
    subfunction_name: Column = F.when(F.col("account_type") == SUBFUNCTION, F.col("account"))
    return joined.withColumn("subfunction_name", subfunction_name)


def load_expense_lines(expense_lines: DataFrame) -> DataFrame:
    """The ledger every indicator reads, in :data:`spendlens.schema.LEDGER_COLUMNS` order."""
    return attach_hierarchy(typed_lines(expense_lines)).select(*LEDGER_COLUMNS)


def account_hierarchy(ledger: DataFrame) -> DataFrame:
    """One row per distinct account (NULL once) with its class, code and names."""
    return ledger.select(
        "account", "account_type", "function_code", "function_name", "subfunction_name"
    ).distinct()


def label_conflicts(ledger: DataFrame) -> DataFrame:
    """Function codes declared under two or more labels, and which label is kept.

    One row per (function_code, label) for codes with at least two distinct
    texts: the label's first year, its number of rows (repeats counted) and
    whether the hierarchy keeps it.
    """
    per_label = (
        ledger.where(F.col("account_type") == FUNCTION)
        .groupBy("function_code", F.col("account").alias("label"))
        .agg(F.min("fiscal_year").alias("first_year"), F.count(F.lit(1)).alias("line_count"))
    )
    per_code = per_label.groupBy("function_code").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.max(F.struct("first_year", "label")).getField("label").alias("kept_label"),
    )
    return (
        per_label.join(per_code.where(F.col("n_labels") >= 2), on="function_code")
        .select(
            "function_code",
            "label",
            "first_year",
            "line_count",
            (F.col("label") == F.col("kept_label")).alias("kept"),
        )
    )


def orphan_subfunctions(ledger: DataFrame) -> DataFrame:
    """Subfunction accounts whose function code never appears as a function row.

    The known codes are at most 100, so broadcasting them keeps subfunction
    rows where they are.
    """
    function_codes = ledger.where(F.col("account_type") == FUNCTION).select("function_code").distinct()
    return (
        ledger.where(F.col("account_type") == SUBFUNCTION)
        .join(F.broadcast(function_codes), on="function_code", how="left_anti")
        .groupBy("account", "function_code")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("entity").alias("entity_count"),
            F.count_distinct("fiscal_year").alias("years"),
        )
        .select("account", "function_code", "line_count", "entity_count", "years")
    )


def typed_archive_lines(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw text fields of scanned archive lines (see ``zip_csv_scan``).

    ``entity_code`` and ``population`` lose their ``.`` separators and become
    bigint when only digits remain; ``amount`` is parsed as Brazilian money.
    Columns named in ``keep`` are carried along unchanged.
    """
    staged = scanned.select(
        "archive_path",
        "member",
        "line_no",
        "fiscal_year",
        F.col("institution").alias("entity"),
        parse_digits(F.col("entity_code")).alias("entity_code"),
        "state",
        parse_digits(F.col("population")).alias("population"),
        "stage",
        "account",
        amount_text(F.col("amount")).alias("amount"),
        account_code(F.col("account")).alias("code"),
        *keep,
    )
    return _classified(staged)


ARCHIVE_LEDGER_COLUMNS = [
    "archive_path",
    "member",
    "line_no",
    "fiscal_year",
    "entity",
    "entity_code",
    "state",
    "population",
    "stage",
    "account",
    "amount",
    "account_type",
    "function_code",
    "function_name",
    "subfunction_name",
]
