"""Near-duplicate groups by SimHash, searched with the generalised pigeonhole principle.

The fingerprint's bits are dealt into parts, correlated bits together.  If each
part ``i`` gets a radius ``r_i`` (-1 leaves it out) and the ``r_i + 1`` sum to
one more than the allowed distance, two fingerprints within that distance agree
on some part up to its radius.  The counts of equal part values over all
fingerprints price every (part, radius) pair, and a dynamic program picks the
radii with the fewest probes and candidates.  Candidates are verified on all
bits, and links between distinct fingerprints become components.

Copies share a fingerprint and are searched once.  Part values shared by very
many distinct fingerprints are linked through common neighbours instead of
pairs (:func:`_crowded_links`), so no group costs the square of its size.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import components
from spendlens.llm.simhash import BITS, fingerprint
from spendlens.llm.storage import saved

CROWD = 2000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text column as a long (see :func:`spendlens.llm.simhash.fingerprint`)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()), pa.int64())

    return of(text)


def near_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", carry: list[str] | None = None, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per input row with its fingerprint and group.

    Returns ``row`` (struct of the ``carry`` columns, all by default),
    ``fingerprint``, ``component_id`` (smallest ``id`` reachable over links of
    at most ``distance`` differing bits, its own included) and ``kept`` (true
    for one row of each component, one with that id).  NULL and empty texts
    have fingerprint zero and link like any other.  Repeated rows share a
    component; rows with a NULL id are members but name a component only if
    all its ids are NULL.
    """
    carry = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"),
        F.col(id).alias("id"),
        simhash(F.col(text), shingle_words).alias("fingerprint"),
    )
    rows = saved(rows.withColumn("uid", F.monotonically_increasing_id()), "simhash-rows")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "uid"))
    prints = saved(rows.groupBy("fingerprint").agg(first.alias("first")), "simhash-prints")
    roots = components(near_links(prints.select("fingerprint"), distance))
    members = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("print"), "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = saved(members.groupBy("root").agg(F.min("first").alias("keeper")), "simhash-keepers")
    keepers = saved(members.join(firsts, "root").select("print", "keeper"), "simhash-groups")
    return rows.join(keepers, rows["fingerprint"] == keepers["print"]).select(
        "row", "fingerprint", F.col("keeper.id").alias("component_id"), (F.col("uid") == F.col("keeper.uid")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group."""
    return near_groups(docs, text, id, None, shingle_words, distance).where("kept").select("row.*")


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits of each other."""
    parts, radii = plan_parts(prints, distance)
    keys = [(i, part) for i, part in enumerate(parts) if radii[i] >= 0]
    if not keys:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    value = lambda part: F.col("fingerprint").bitwiseAND(F.lit(_mask(part)))
    index = prints.select("fingerprint", F.explode(F.array(*(F.struct(F.lit(i).alias("part"), value(p).alias("key")) for i, p in keys))).alias("at"))
    index = index.select("fingerprint", "at.*")
    crowds = saved(index.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key"), "simhash-crowds")

    near = lambda i, p: F.transform(_flip_masks(p, radii[i]), lambda flip: F.struct(F.lit(i).alias("part"), value(p).bitwiseXOR(flip).alias("key")))
    probes = prints.select(F.col("fingerprint").alias("b"), F.explode(F.concat(*(near(i, p) for i, p in keys))).alias("at"))
    open_index = index.join(crowds, ["part", "key"], "left_anti")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = open_index.withColumnRenamed("fingerprint", "a").join(probes.select("b", "at.*"), ["part", "key"])
    pairs = pairs.where((F.col("a") != F.col("b")) & (apart <= distance)).select("a", "b")
    crowd = probes.select("b", "at.*").join(crowds, ["part", "key"], "left_semi").select(F.col("b").alias("fingerprint")).distinct()
    return pairs.unionByName(_crowded_links(crowd, distance))


def _crowded_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links of the fingerprints in ``crowd`` through values close to both ends.

    Two values within ``distance`` bits have a value in between, at most half
    the distance (rounded down) from one and the rest from the other.  All that
    meet at such a value link to one of the closer ones, so the links number at
    most the values probed.
    """
    closer, farther = distance // 2, distance - distance // 2
    every = range(BITS)
    around = lambda r: F.explode(F.transform(_flip_masks(every, r), lambda flip: F.col("fingerprint").bitwiseXOR(flip)))
    hubs = crowd.select("fingerprint", around(closer).alias("between")).groupBy("between").agg(F.min("fingerprint").alias("a"))
    met = crowd.select(F.col("fingerprint").alias("b"), around(farther).alias("between")).join(hubs, "between")
    return met.where("a != b").select("a", "b").distinct()


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits``."""
    return [_mask(some) for r in range(radius + 1) for some in combinations(bits, r)]


def _flip_masks(bits, radius: int) -> Column:
    """The masks of :func:`_flips` as one constant array."""
    return F.split(F.lit(",".join(map(str, _flips(bits, radius)))), ",").cast("array<long>")


def plan_parts(prints: DataFrame, distance: int) -> tuple[list[list[int]], list[int]]:
    """Parts of the bits and the radius of each, for the cheapest complete search."""
    total, together = _bit_counts(prints)
    if total < 2:
        return [list(range(BITS))], [-1]
    ones = np.diag(together) / total
    agree = np.clip(ones**2 + (1 - ones) ** 2, 0.5, 1 - 1e-9)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    tied = np.abs(together / total - np.outer(ones, ones)) / np.outer(spread, spread)
    layouts = [group_bits(tied, n) for n in range(2, distance + 2)]
    flat = [(n, i, part) for n, parts in enumerate(layouts) for i, part in enumerate(parts)]
    keyed = prints.select(
        F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("key")) for n, i, p in flat))).alias("at")
    )
    counts = keyed.groupBy("at").count()
    equal = {(r["n"], r["i"]): r["pairs"] for r in counts.groupBy("at.n", "at.i").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1)).alias("pairs")).collect()}
    plans = []
    for n, parts in enumerate(layouts):
        costs = []
        for i, part in enumerate(parts):
            odds = (1 - agree[part]) / agree[part]
            ways, reach = np.zeros(distance + 1), [0.0]
            ways[0] = 1
            for x in odds:
                ways[1:] += ways[:-1] * x
            for r in range(distance + 1):
                reach.append(total * len(_flips(part, r)) + equal[n, i] * ways[: r + 1].sum())
            costs.append(reach)
        plans.append((*allocate(costs, distance + 1), parts))
    _, radii, parts = min(plans, key=lambda plan: plan[0])
    return parts, radii


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Cheapest split of ``units`` over parts; ``costs[i][u]`` is part i's cost with u units, radius u - 1."""
    best = {0: (0.0, [])}
    for part in costs:
        best = {
            total: min((best[total - u][0] + part[u], best[total - u][1] + [u - 1]) for u in range(min(total, len(part) - 1) + 1) if total - u in best)
            for total in range(units + 1)
            if any(total - u in best for u in range(min(total, len(part) - 1) + 1))
        }
    return best[units]


def group_bits(tied: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` of about equal size, each grown by the bits most tied to it."""
    left, out = set(range(len(tied))), []
    for i in range(parts):
        want = len(left) // (parts - i)
        part = [max(sorted(left), key=lambda b: tied[b, sorted(left)].sum())]
        left -= {part[0]}
        while len(part) < want:
            part.append(max(sorted(left), key=lambda b: tied[b, part].sum()))
            left -= {part[-1]}
        out.append(sorted(part))
    return out


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def count(batches):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            block = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), "<i8")
            bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += len(bits)
            both += bits.T @ bits
        cells = np.append(both.ravel(), total).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "n": cells})

    rows = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)
