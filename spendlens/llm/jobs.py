"""Ready-made jobs: each operator over the tables of a folder, with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import contained_items
from spendlens.llm.exact_dedup import exact_groups
from spendlens.llm.fill_middle import fill_in_middle, original_text
from spendlens.llm.language_model import fit_language_model, model_scores
from spendlens.llm.license_scan import license_scan
from spendlens.llm.near_dedup import near_groups
from spendlens.llm.ngram_classifier import fit, scored
from spendlens.llm.packing import pack
from spendlens.llm.repeated_text import without_repeats
from spendlens.llm.resampling import resample
from spendlens.llm.storage import temporary_folder
from spendlens.llm.toxicity import fit_toxicity, toxicity
from spendlens.llm.warc import read_archives, write_archives
from spendlens.sources.tables import read_table


def fold(id: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id's text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def vocabulary_file() -> str:
    """Byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share they hold."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), vocabulary_file(), keep_ids=False)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_groups(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return groups.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    weights = fit(docs, labels, "quality")
    scores = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), scored(F.col("text"), weights).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_groups(docs, carry=["doc_id", "text_sha256"]).select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.hits")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives under the checkpoint folder and read back."""
    folder = temporary_folder(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License and rights statements of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(fold("doc_id", 7) != 2))
    found = docs.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), model_scores(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte runs of earlier ones."""
    found = without_repeats(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document against the benchmark texts, and the tenth that is drawn."""
    found = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), carry=["doc_id"])
    return found.select("row.doc_id", "n_features", "weight", "score", "rank")


def middle_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with the text read back from it."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("found")).select("doc_id", "found.*")
    restored = original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
