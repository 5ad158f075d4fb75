"""Incremental ledger loads: declaration rows or whole archives appended as they arrive.

Rows are typed and classified as they stream in and appended to a
year-partitioned Parquet ledger through the file sink, whose commit log
makes every input row land exactly once across restarts.  Function and
subfunction names depend on every row received so far (a later label can
win), so they are attached when the ledger is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.ledger import (
    ARCHIVE_LEDGER_COLUMNS,
    attach_hierarchy,
    typed_archive_lines,
    typed_lines,
)
from spendlens.schema import LEDGER_COLUMNS
from spendlens.sources.archives import STATUS_COLUMNS, scan_archives, skipped_records
from spendlens.sources.ledger_store import read_ledger, unsorted_partitions, write_ledger
from spendlens.streaming.triggers import apply_trigger


def _append(rows: DataFrame, ledger_dir: str, checkpoint_dir: str, processing_time: str | None) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("fiscal_year")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", ledger_dir)
    )
    with unsorted_partitions(rows.sparkSession):
        return apply_trigger(writer, processing_time).start()


def start_ledger_stream(
    expense_lines: DataFrame, ledger_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Append typed declaration rows to the ledger as they arrive (any arrival order)."""
    return _append(typed_lines(expense_lines), ledger_dir, checkpoint_dir, processing_time)


def read_streamed_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger appended so far, with hierarchy names from all of its rows."""
    rows = spark.read.parquet(ledger_dir)
    return attach_hierarchy(rows).select(*LEDGER_COLUMNS)


def start_archive_stream(
    archives: DataFrame, ledger_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Unzip newly arrived archives into the year-partitioned ledger, with their status.

    Each archive is read once: its data rows and its status records (file
    and member statuses) go through the same file sink, partitioned by
    fiscal year, so they commit together exactly once.  The ``record``
    column tells them apart; see :func:`read_archive_ledger` and
    :func:`read_archive_report`.
    """
    records = typed_archive_lines(scan_archives(archives), keep=STATUS_COLUMNS)
    return _append(records, ledger_dir, checkpoint_dir, processing_time)


def read_archive_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The archive ledger ingested so far, with hierarchy names from all of its rows."""
    rows = spark.read.parquet(ledger_dir).where(F.col("record") == "row")
    return attach_hierarchy(rows).select(*ARCHIVE_LEDGER_COLUMNS)


def read_archive_report(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Files and members ingested so far that produced no rows, with why."""
    return skipped_records(spark.read.parquet(ledger_dir))


def compact_streamed_ledger(spark: SparkSession, stream_dir: str, out_dir: str) -> DataFrame:
    """Rewrite a streamed ledger as a compact ledger dataset in ``out_dir``.

    Every micro-batch of the file sink adds small files to each year folder.
    This reads only what the sink committed (its metadata log), brings each
    year's rows together in few tasks and writes them as a batch ledger.
    The stream keeps appending to ``stream_dir``; run this on a schedule and
    point readers at ``out_dir``.  Returns the compacted ledger as read back.
    """
    write_ledger(spark.read.parquet(stream_dir).hint("rebalance", "fiscal_year"), out_dir)
    return read_ledger(spark, out_dir, LEDGER_COLUMNS)
