"""Execution rates kept up to date as declaration rows stream in.

Committed and paid money is summed per (fiscal_year, entity, state, function
code, account text) over function rows of every stage.  Each micro-batch adds
the sums of its own rows to ``<dir>/sums``, and the reader adds them up: an
arriving batch costs what its rows cost, however many groups there are, and
no executor keeps them in memory.  Keeping the account text lets the reader
choose each code's label from all rows received so far (a later label can
replace an earlier one), so the names always match a batch run over the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions import percent
from spendlens.operators.ledger import typed_lines
from spendlens.schema import COMMITTED, FUNCTION, PAID
from spendlens.streaming.changelog import changelog_sink, committed_batches, compact_changelog, logged_rows
from spendlens.streaming.triggers import apply_trigger

_KEYS = ["fiscal_year", "entity", "state", "function_code", "account"]
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("entity", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("function_code", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("committed", T.DecimalType(28, 2)),
        T.StructField("paid", T.DecimalType(28, 2)),
        T.StructField("rate_rows", T.LongType()),
    ]
)


def start_execution_rate_stream(
    expense_lines: DataFrame, out_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream over raw declaration rows (``expense_lines`` layout)."""
    if committed_batches(expense_lines.sparkSession, out_dir):
        raise FileExistsError(f"{out_dir} holds running totals, to which sums cannot be added; start with new folders")
    rows = typed_lines(expense_lines).where(F.col("account_type") == FUNCTION)
    write = changelog_sink(_sums_dir(out_dir))
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: write(_batch_sums(batch), batch_id)).option("checkpointLocation", checkpoint_dir)
    return apply_trigger(writer, processing_time).start()


def _sums_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/sums"


def _batch_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        F.sum(F.when(F.col("stage") == COMMITTED, F.col("amount"))).alias("committed"),
        F.sum(F.when(F.col("stage") == PAID, F.col("amount"))).alias("paid"),
        F.count(F.when(F.col("stage").isin(COMMITTED, PAID), F.lit(1))).alias("rate_rows"),
    )


def _added_up(spark: SparkSession, sums_dir: str, keys: list[str], schema: T.StructType, last: int) -> DataFrame:
    """One row per group over all batches up to ``last``."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
    return logged_rows(spark, sums_dir, schema, last).groupBy(*keys).agg(*sums)


def compact_execution_rates(spark: SparkSession, out_dir: str) -> None:
    """Add up the batches so far into one snapshot, so that readers skip them; the stream may go on meanwhile."""
    compact_changelog(spark, _sums_dir(out_dir), _KEYS, _STATE_SCHEMA, _added_up)


def read_execution_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rate per (fiscal_year, entity, state, function_name), labels from all rows so far."""
    state = logged_rows(spark, _sums_dir(out_dir), _STATE_SCHEMA)
    labels = (
        state.groupBy("function_code", "account")
        .agg(F.min("fiscal_year").alias("first_year"))
        .groupBy("function_code")
        .agg(F.max(F.struct("first_year", "account")).getField("account").alias("function_name"))
    )
    keys = ["fiscal_year", "entity", "state", "function_name"]
    totals = (
        state.where(F.col("rate_rows") > 0)
        .join(F.broadcast(labels), on="function_code")
        .groupBy(*keys)
        .agg(
            F.sum("committed").cast("decimal(28,2)").alias("committed"),
            F.sum("paid").cast("decimal(28,2)").alias("paid"),
        )
    )
    return totals.select(*keys, "committed", "paid", percent(F.col("paid"), F.col("committed"), 1).alias("rate"))
