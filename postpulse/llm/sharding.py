"""Weighted placement of rows on shards through a tree of regions, racks and shards.

A row descends the tree.  At every node it draws one hash for each child and follows the
child with the smallest ``-ln(draw) / weight``, so a child is chosen in proportion to its
weight and a draw depends on nothing but the row's key and the child's path.  When a weight
grows, rows move only into the subtree that grew; when it shrinks, only out of it.  A new
shard that hangs below a region of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from postpulse.session import checkpoint_root

#: region -> rack -> shard -> weight; any depth works.
Tree = dict

SIXTEEN_SHARDS: Tree = {
    f"region{r}": {f"rack{k}": {4 * r + 2 * k + s: 1.0 for s in range(2)} for k in range(2)}
    for r in range(4)
}


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region and rack of its own."""
    return {**tree, f"region-of-{shard}": {"rack0": {shard: weight}}}


def tree_weight(tree: Tree | float) -> float:
    return sum(map(tree_weight, tree.values())) if isinstance(tree, dict) else float(tree)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard (int) that a key descends to.  Null keys share one shard."""
    children = [(name, child, tree_weight(child)) for name, child in tree.items()]
    children = [c for c in children if c[2] > 0]
    if not children:
        raise ValueError("a tree needs at least one shard of positive weight")

    def draw(name, weight):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight)

    below = [shard_of(key, child, f"{path}/{name}") if isinstance(child, dict)
             else F.lit(int(name)) for name, child, _ in children]
    if len(children) == 1:
        return below[0]
    chosen = F.array_min(F.array(*[
        F.struct(draw(name, weight).alias("draw"), F.lit(i).alias("child"))
        for i, (name, _, weight) in enumerate(children)]))["child"]
    return F.element_at(F.array(*below), chosen + 1)


def assign_shards(rows: DataFrame, key: str, tree: Tree, output: str = "shard") -> DataFrame:
    """Add the shard of each row as an int column.

    Repeated keys go to the same shard.  An existing column called ``output`` is replaced.
    """
    return rows.withColumn(output, shard_of(F.col(key), tree))


def number_within_shards(rows: DataFrame, shard: str = "shard", output: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    A shard's rows never meet in one task.  The rows are written once, so that their places
    in the partitions are fixed; each partition then numbers its own rows of a shard, and
    the counts of the partitions before it are added.
    """
    checkpoint_root(rows.sparkSession)
    placed = (rows.withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_place", 33)).checkpoint())
    earlier = W.partitionBy(shard).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = (placed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .drop("_n"))
    within = W.partitionBy(shard, "_part").orderBy("_place")
    return (placed.join(starts, [shard, "_part"])
            .withColumn(output, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_place", "_part", "_start"))
