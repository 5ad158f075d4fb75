"""Shared storage for intermediate tables, taken from the Spark session.

Jobs that must materialise data (ledger files, streaming checkpoints,
lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor.  Nothing here falls back to a machine-local folder.
"""

import uuid

from pyspark.sql import SparkSession


def _named_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the cluster names a folder in ``spark.checkpoint.dir``."""
    return bool(_named_root(spark))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises if the cluster names none."""
    root = _named_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/spendlens/{name}-{uuid.uuid4().hex}"
