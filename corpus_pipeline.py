"""From raw documents to packed training sequences, in five stages.

Low-quality documents go first, then exact copies, near copies and documents
that contain benchmark items; what remains is packed.  Every stage is written
as Parquet and read again, so a lost executor never costs an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.exact_dedup import drop_exact_copies
from spendlens.llm.jobs import vocabulary_file
from spendlens.llm.near_dedup import drop_near_copies
from spendlens.llm.ngram_classifier import fit, scored
from spendlens.llm.packing import pack
from spendlens.llm.storage import saved
from spendlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, accepts."""
    weights = fit(docs, read_table(spark, sf_dir, "labels"), "quality")
    return docs.where(scored(F.col("text"), weights) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return pack(docs, vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
