"""Benchmark decontamination: test items contained in documents.

A short item inside a long document has a tiny Jaccard similarity to it, so
plain MinHash signatures miss it.  Here each item keeps its smallest shingle
hashes, as many as guarantee that a document holding the required share of the
item's shingles has at least one of them.  Items are partitioned by size; each
size class has its own hash bound and its own least document size, so a
document offers only the shingles that some item it could contain may have
kept.  Candidates are verified by exact containment of the shingle texts.

Only DataFrame functions are used, so all work stays in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import saved

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits, one space apart; NULL counts as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def _hashes(words: Column, count: int) -> Column:
    """Hash of every run of ``count`` words; none where there are fewer."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - count), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(count))))
    return F.when(F.size(words) >= count, runs).otherwise(F.array().cast("array<long>"))


def _items(benchmark: DataFrame, text: str, id: str, count: int, share: float) -> DataFrame:
    """Items with their distinct shingles and smallest hashes; items without words drop out."""
    items = benchmark.select(F.col(id).alias("item_id"), plain_words(F.col(text)).alias("plain")).where("plain != ''")
    items = saved(items.select("item_id", F.split("plain", " ").alias("words")), "benchmark-words")
    words = F.col("words")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - count + 1, F.lit(1))), lambda i: F.concat_ws(" ", F.slice(words, i, count)))
    # An item with fewer words than a shingle is one shingle of its own length.
    hashes = _hashes(words, count)
    for fewer in range(1, count):
        hashes = F.when(F.size(words) == fewer, _hashes(words, fewer)).otherwise(hashes)
    items = items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.least(F.size(words), F.lit(count)).alias("run"),
        F.array_distinct(runs).alias("shingles"),
        F.sort_array(F.array_distinct(hashes)).alias("hashes"),
    )
    needed = F.ceil(F.size("hashes") * F.lit(share)).cast("int")
    return saved(items.withColumn("needed", needed).withColumn("hashes", F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 1)), "benchmark-items")


def contained_items(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id",
    item_text: str = "text", item_id: str = "item_id", shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
) -> DataFrame:
    """Every (document, item) pair where the document holds the required share of the item.

    Returns ``id``, ``item_id``, ``item_shingles`` (distinct shingles of the
    item), ``shared_shingles`` and ``containment``.  Case and punctuation do
    not count.  An item with fewer words than a shingle must stand in the
    document as a whole; leave out items so short that any text holds them.  NULL or empty texts match nothing, repeated rows
    give one pair, and rows with equal ids are judged together.
    """
    items = _items(benchmark, item_text, item_id, shingle_words, containment)
    classes = items.groupBy("run", F.floor(F.log2("needed")).alias("class")).agg(F.min("needed").alias("least"), F.max(F.element_at("hashes", -1)).alias("most"))
    found = classes.collect()
    bounds = [(row["least"], row["most"]) for row in found if row["run"] == shingle_words]
    short = sorted((row["run"], row["most"]) for row in found if row["run"] < shingle_words)
    sketches = saved(items.select("item", F.explode("hashes").alias("hash")), "benchmark-sketches")

    worded = docs.select(F.col(id).alias("id"), F.split(plain_words(F.col(text)), " ").alias("words"))
    offered = worded.select("id", "words", _hashes(F.col("words"), shingle_words).alias("hashes"))
    lowest = F.lit(-(2**63))
    bound = F.greatest(lowest, lowest, *(F.when(F.size("hashes") >= least, F.lit(most)).otherwise(lowest) for least, most in bounds))
    offered = offered.select("id", "words", "hashes", bound.alias("bound"))
    upto = lambda hashes, most: F.filter(hashes, lambda h: h <= most)
    kept = [upto("hashes", F.col("bound")), *(upto(_hashes(F.col("words"), run), F.lit(most)) for run, most in short)]
    offered = offered.select("id", F.explode(F.concat(*kept) if short else kept[0]).alias("hash"))
    candidates = saved(offered.join(sketches, "hash").select("id", "item").distinct(), "benchmark-candidates")

    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts = texts.join(candidates.withColumnRenamed("id", "at"), F.col("id").eqNullSafe(F.col("at")))
    texts = texts.select("id", "item", F.concat(F.lit(" "), plain_words(F.col("text")), F.lit(" ")).alias("plain"))
    holds = lambda s: F.contains("plain", F.concat(F.lit(" "), s, F.lit(" ")))
    found = texts.join(items.select("item", "item_id", "shingles", "needed"), "item").select(
        "id", "item_id", F.size("shingles").alias("item_shingles"), "needed", F.size(F.filter("shingles", holds)).alias("shared_shingles")
    )
    found = found.where("shared_shingles >= needed").withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    best = F.max(F.struct("containment", "item_shingles", "shared_shingles")).alias("best")
    return found.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id), "item_id", "best.item_shingles", "best.shared_shingles", "best.containment"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaks = saved(contained_items(docs, benchmark, text, id).select(F.col(id).alias("leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, docs[id].eqNullSafe(leaks["leak"]), "left_anti")
