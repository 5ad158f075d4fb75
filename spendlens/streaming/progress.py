"""Reporting progress as filing events arrive: entities, deliveries and rectifications per year.

Events may arrive late and more than once.  No event is dropped for
lateness (there is no watermark), and a repeated event is recognised by its
``delivery_id`` through deduplication state in the checkpoint.  State grows
with the number of distinct deliveries, one small entry per filed
declaration, and should use the RocksDB state store provider at scale.
It lies in :data:`STATE_PARTITIONS` parts at most: every micro-batch opens and saves
each of them and reports on it to Spark's driver, however few events arrived.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.streaming.changelog import changelog_sink, latest_rows
from spendlens.streaming.triggers import apply_trigger

STATE_PARTITIONS = 24
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("entity_code", T.LongType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("rectifications", T.LongType()),
    ]
)


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """A stream that first starts within this block keeps its state in :data:`STATE_PARTITIONS` parts at most."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_reporting_progress(
    deliveries: DataFrame, out_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream: accepted deliveries, deduplicated, counted per (year, entity code)."""
    accepted = deliveries.where(F.col("status") == "accepted").dropDuplicates(["delivery_id"])
    counts = accepted.groupBy("fiscal_year", "entity_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("kind") == "rectification", F.lit(1))).alias("rectifications"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(deliveries.sparkSession):
        return apply_trigger(writer, processing_time).start()


def read_reporting_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per fiscal year: distinct entity codes, deliveries, rectifications."""
    state = latest_rows(spark, out_dir, ["fiscal_year", "entity_code"], _STATE_SCHEMA)
    return state.groupBy("fiscal_year").agg(
        F.count("entity_code").alias("entities"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("rectifications").alias("rectifications"),
    )
