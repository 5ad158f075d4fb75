"""Batch-keyed change logs for streaming aggregates in update mode.

Each micro-batch writes the groups it changed to ``<dir>/batch_id=<n>``.
A replayed batch (after a failure before the checkpoint commit) recomputes
the same rows from the same state and offsets and overwrites its folder, so
nothing is counted twice.  Readers keep, per key, the row of the greatest
committed batch; only folders with a ``_SUCCESS`` file are read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def changelog_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed groups under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def committed_batches(spark: SparkSession, out_dir: str, kind: str = "batch_id") -> list[str]:
    """Paths of the ``<kind>=<n>`` folders whose write completed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{kind}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                paths.append(status.getPath().toString())
    return sorted(paths)


def _number(path: str) -> int:
    return int(path.rsplit("=", 1)[1])


def compact_changelog(
    spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType, merged: Callable[..., DataFrame] | None = None
) -> None:
    """Write the current value of every group as one snapshot, so that readers skip older batches.

    The snapshot ``<dir>/upto=<n>`` stands for all batches up to ``n``.  It may
    be taken while the stream runs.  The batches it replaces are no longer
    read and may be archived.  ``merged`` makes one row per group of the log, by
    default :func:`latest_rows`.
    """
    batches = committed_batches(spark, out_dir)
    snapshots = committed_batches(spark, out_dir, "upto")
    last = max(map(_number, batches), default=-1)
    if last > max(map(_number, snapshots), default=-1):
        (merged or latest_rows)(spark, out_dir, keys, schema, last).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/upto={last}")


def logged_rows(spark: SparkSession, out_dir: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Every row of the committed batches with its ``batch_id``, up to batch ``last`` if given.

    Only the latest snapshot of :func:`compact_changelog` and the batches after it are read.
    """
    snapshot = max(committed_batches(spark, out_dir, "upto"), key=_number, default=None)
    done = -1 if snapshot is None else _number(snapshot)
    paths = [p for p in committed_batches(spark, out_dir) if _number(p) > done and (last is None or _number(p) <= last)]
    changes = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    if paths:
        changes = spark.read.option("basePath", out_dir).schema(
            T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        ).parquet(*paths)
    if snapshot is not None:
        changes = changes.unionByName(spark.read.schema(schema).parquet(snapshot).withColumn("batch_id", F.lit(done).cast("bigint")))
    return changes


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType, last: int | None = None) -> DataFrame:
    """The current value of every group: its row from the latest committed batch, up to batch ``last`` if given."""
    changes = logged_rows(spark, out_dir, schema, last)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v").getField(v).alias(v) for v in values])
