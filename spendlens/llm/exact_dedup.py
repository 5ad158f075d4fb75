"""Exact deduplication by distributed radix partitioning of the texts' bytes.

Documents start in groups of equal byte length and equal first bytes.  Each
round reads the next digit (a run of successive bytes) of every document that
still shares a group and splits the groups by it, until a group holds one
document or its texts have ended.  Texts are compared byte by byte through the
digits, so no digest decides equality.  Digits grow from round to round, so
that equal texts of any length end after a few.

Groups are counted by partial aggregation and looked up through a join that
adaptive execution can split, so a text copied into a third of all rows costs
no task more than its share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import saved

FIRST_DIGIT = 32
NEXT_DIGIT = 512
GROWTH = 16


def _digit(data: Column, width: int) -> Column:
    return F.substring(data, 1, width)


def _after(width: int) -> Column:
    return F.substring("rest", F.lit(width + 1), F.greatest(F.octet_length("rest") - width, F.lit(0)))


def exact_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Returns ``row`` (struct of the ``carry`` columns, all by default),
    ``keep_id`` (largest ``id`` among the equal texts), ``group_size`` and
    ``kept`` (true for one row of each group, one with ``keep_id``).  A NULL
    text equals the empty text.  Repeated rows are copies of each other; a
    NULL id ranks lowest.  An empty table gives an empty result.
    """
    carry = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(F.lit(0), *(F.col(f"`{c}`") for c in carry if c != text)).alias("rest_of_row"), F.col(id).alias("id"), F.col(text).alias("text")
    )
    data = F.coalesce("text", F.lit("")).cast("binary")
    size, head = F.octet_length(data), _digit(data, FIRST_DIGIT)
    shared = rows.groupBy(size.alias("size"), head.alias("head")).count().where("count > 1")
    shared = saved(shared.select("size", "head", F.monotonically_increasing_id().alias("group")), "exact-heads")
    # A merge join at every size: its cost stays in proportion, and hot heads are split.
    placed = rows.join(shared.hint("merge"), (size == shared["size"]) & (head == shared["head"]), "left")
    needed = F.col("text") if text in carry else F.when(F.col("group").isNotNull(), F.col("text"))
    placed = saved(placed.select("rest_of_row", "id", "group", needed.alias("text"), F.monotonically_increasing_id().alias("uid")), "exact-rows")
    row = F.struct(*(F.col("text").alias(c) if c == text else F.col("rest_of_row").getField(c).alias(c) for c in carry)).alias("row")

    active = placed.where("group is not null").select("uid", "id", "group", data.alias("rest")).withColumn("rest", _after(FIRST_DIGIT))
    ended, depth = [], 0
    while True:
        active = _split(active, min(NEXT_DIGIT * GROWTH**depth, 2**31 - 2))
        ended.append(active.where("ended").select("uid", "keeper", "size"))
        active = active.where("not ended").select("uid", "id", "group", "rest")
        depth += 1
        if active.isEmpty():
            break
    groups = ended[0]
    for more in ended[1:]:
        groups = groups.unionByName(more)

    alone = placed.where("group is null").select(row, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared_rows = placed.where("group is not null").select(row, "id", "uid").join(groups, "uid", "left")
    return alone.unionByName(
        shared_rows.select(
            "row",
            F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
            F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
            F.coalesce(F.col("keeper.uid") == F.col("uid"), F.lit(True)).alias("kept"),
        )
    )


def _split(active: DataFrame, width: int) -> DataFrame:
    """Split every group by its next ``width`` bytes; documents left alone drop out."""
    digit = _digit(F.col("rest"), width)
    parts = active.groupBy("group", digit.alias("digit")).agg(
        F.count(F.lit(1)).alias("size"), F.max(F.struct("id", "uid")).alias("keeper")
    )
    parts = saved(
        parts.where("size > 1").select(F.col("group").alias("parent"), "digit", "size", "keeper", F.monotonically_increasing_id().alias("part")),
        "exact-parts",
    )
    joined = active.join(parts, (F.col("group") == F.col("parent")) & (digit == F.col("digit")))
    return saved(
        joined.select(
            "uid", "id", "keeper", "size",
            F.col("part").alias("group"),
            (F.octet_length("rest") <= width).alias("ended"),
            _after(width).alias("rest"),
        ),
        "exact-split",
    )


def drop_exact_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest ``id``."""
    return exact_groups(docs, text, id).where("kept").select("row.*")
