"""Entities grouped by how they split their spending across functions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import percent
from spendlens.operators.common import function_rows
from spendlens.schema import PAID

STARTS = 5


def spending_profiles(clean: DataFrame, year: int) -> DataFrame:
    """Per entity with paid money, the share of every function code found that year, in code order."""
    rows = function_rows(clean).where((F.col("stage") == PAID) & (F.col("fiscal_year") == year))
    # Summed and stored first, so that the lines are read once for the codes and the profiles.
    rows = rows.groupBy("entity_code", "account_code").agg(F.sum("amount").cast("decimal(28,2)").alias("amount")).checkpoint()
    # At most 100 function codes.
    codes = sorted(row["account_code"] for row in rows.select("account_code").distinct().collect())
    on = lambda code: F.coalesce(F.sum(F.when(F.col("account_code") == code, F.col("amount"))), F.lit(0))
    totals = rows.groupBy("entity_code").agg(F.sum("amount").alias("total"), F.array(*map(on, codes)).alias("paid"))
    return totals.where("total > 0").select("entity_code", F.transform("paid", lambda p: percent(p, F.col("total"))).alias("profile"))


def _measured(grouped: DataFrame) -> DataFrame:
    """Add every entity's distance to the mean profile of its group, and the group's size."""
    means = F.posexplode("profile").alias("i", "part")
    parts = grouped.select("peer_group", means).groupBy("peer_group", "i").agg(F.avg("part").alias("part"), F.count(F.lit(1)).alias("group_size"))
    # One part for each of at most 100 function codes.
    centres = parts.groupBy("peer_group").agg(F.max("group_size").alias("group_size"), F.array_sort(F.collect_list(F.struct("i", "part")))["part"].alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return grouped.join(centres, "peer_group").select("entity_code", "profile", "peer_group", distance.alias("distance"), "group_size")


def fill_groups(grouped: DataFrame, k: int) -> DataFrame:
    """Give each of the ``k`` numbers without members the profile that lies furthest from its group's centre.

    K-means may leave groups empty.  A profile away from its centre has others
    beside it, so no group loses its last member.
    """
    used = {row["peer_group"] for row in grouped.select("peer_group").distinct().collect()}
    for number in sorted(set(range(k)) - used):
        furthest = _measured(grouped).orderBy(F.desc("distance"), "profile").first()["profile"]
        moves = F.col("profile") == F.array(*map(F.lit, furthest))
        grouped = grouped.withColumn("peer_group", F.when(moves, F.lit(number)).otherwise(F.col("peer_group")))
    return grouped


def peer_groups(clean: DataFrame, year: int, k: int = 8) -> DataFrame:
    """Each entity's group among ``k``, its distance to the group's centre and the group's size.

    K-means from several starts; the run with the most groups and the least
    squared distance counts.  With ``k`` or fewer distinct profiles each is
    its own group.
    """
    profiles = spending_profiles(clean, year).checkpoint()
    distinct = profiles.select("profile").distinct().limit(k + 1).collect()
    if not distinct:
        return profiles.select("entity_code", F.lit(0).alias("peer_group"), F.lit(0.0).alias("distance"), F.lit(0).cast("long").alias("group_size"))
    if len(distinct) <= k:
        numbers = F.array(*[F.array(*map(F.lit, row["profile"])) for row in distinct])
        grouped = profiles.withColumn("peer_group", (F.array_position(numbers, F.col("profile")) - 1).cast("int"))
    else:
        points = profiles.withColumn("features", array_to_vector("profile")).cache()
        models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6).fit(points) for seed in range(STARTS)]
        best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
        grouped = best.transform(points).select("entity_code", "profile", F.col("prediction").alias("peer_group"))
        grouped = fill_groups(grouped, k)
    return _measured(grouped).drop("profile")
