"""Intermediate tables on the cluster's shared storage."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import work_path


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, removed when the application ends."""
    path = work_path(spark, name)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(hadoop)
    store.deleteOnExit(hadoop)
    return store.makeQualified(hadoop).toString()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the stored table.

    The stored copy cuts the lineage, so a lost executor costs a reread and
    not a recomputation, and its size is known, so Spark broadcasts it in a
    join only when it is small.  The folder goes when the application ends.
    """
    path = f"{temporary_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
