"""Connected components of a link table, by repeated contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``); equal roots mean one component.

    Each round hooks every node to its smallest neighbour, shortens the hooks
    to their ends and contracts the links to those ends.  At least half of the
    nodes that still have links go in each round.  Links, nodes and roots stay
    in tables; only their counts reach the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = saved(both.where("a != b").distinct(), "links")
    roots = left.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    while not left.isEmpty():
        hooks = _flat(saved(left.groupBy(F.col("a").alias("from")).agg(F.least(F.min("b"), F.col("from")).alias("to")), "hooks"))
        roots = saved(
            roots.join(hooks, roots["root"] == hooks["from"], "left").select("node", F.coalesce("to", "root").alias("root")), "roots"
        )
        ends = left.join(hooks.toDF("a", "x"), "a").join(hooks.toDF("b", "y"), "b")
        left = saved(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return roots


def _flat(hooks: DataFrame) -> DataFrame:
    """Follow every hook to the node that hooks to itself."""
    while True:
        onward = hooks.select(F.col("from").alias("to"), F.col("to").alias("next"))
        longer = saved(hooks.join(onward, "to").select("from", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "hooks")
        hooks = longer.select("from", "to")
        if longer.where("moved").isEmpty():
            return hooks
