"""Loaded declaration lines compared with the original files they came from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import parse_amount, parse_digits
from spendlens.functions.labels import composed
from spendlens.sources.archives import member_statuses, scanned_rows, skipped_records

TEXTS = ("institution", "state", "population", "stage", "account", "amount")
FIELDS = sorted([*TEXTS, "entity_code"])


def files_not_compared(records: DataFrame) -> DataFrame:
    """Original files that are unreadable, hold no CSV or have a header without a needed column."""
    return skipped_records(records)


def audit_loaded_lines(archives: DataFrame, records: DataFrame, expense_lines: DataFrame) -> DataFrame:
    """Lines that only the original file has, only the loaded table has, or that differ in a field.

    ``archives`` names the ``delivery_id`` of each file's ``path``; ``records``
    are their :func:`spendlens.sources.archives.scan_archives` output.  One row
    per (delivery_id, line_no) with its ``issue`` (``not_loaded``,
    ``not_filed`` or ``changed``), the changed ``fields`` and both amounts.

    Texts compare exactly but for the encoding of accents, an empty text
    equals NULL, and copies of a loaded line count once.  Deliveries without a
    readable file are left out.
    """
    delivery = archives.select("delivery_id", F.col("path").alias("archive_path"))
    readable = member_statuses(records).where("status = 'read'").select("archive_path").distinct().join(delivery, "archive_path")
    side = lambda code: F.struct(*(composed(F.nullif(F.col(c), F.lit(""))).alias(c) for c in TEXTS), code.alias("entity_code"))
    filed = scanned_rows(records).join(F.broadcast(delivery), "archive_path").select("delivery_id", "line_no", side(parse_digits(F.col("entity_code"))).alias("filed"))
    # Files are few beside lines; sent to every task, they leave only the lines to compare to shuffle, once for copies and join.
    loaded = expense_lines.join(F.broadcast(readable.select("delivery_id")), "delivery_id", "left_semi")
    loaded = loaded.select("delivery_id", "line_no", side(F.col("entity_code")).alias("loaded")).repartition("delivery_id", "line_no").distinct()
    both = filed.join(loaded, ["delivery_id", "line_no"], "full_outer")
    present = F.col("filed").isNotNull() & F.col("loaded").isNotNull()
    differing = F.filter(
        F.array(*(F.when(~F.col("filed")[c].eqNullSafe(F.col("loaded")[c]), F.lit(c)) for c in FIELDS)), lambda name: name.isNotNull()
    )
    compared = both.withColumn("fields", F.when(present, differing).otherwise(F.array().cast("array<string>")))
    issue = F.when(F.col("loaded").isNull(), "not_loaded").when(F.col("filed").isNull(), "not_filed").when(F.size("fields") > 0, "changed")
    return compared.withColumn("issue", issue).where("issue is not null").select(
        "delivery_id", "line_no", "issue", "fields", parse_amount(F.col("filed.amount")).alias("filed_amount"), parse_amount(F.col("loaded.amount")).alias("loaded_amount")
    )
