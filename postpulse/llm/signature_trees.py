"""Signature trees: links between similar sets, found without comparing all of them.

A tree's leaves are sets, each with a bitmap of its members' hashes.  A node holds the combined (OR)
bitmap of what is below it and the range of sizes.  Pairs of nodes are followed down from the roots
for as long as the bits that both have still allow for enough common members.  Nodes also know the
groups below them, so that sets already joined in one group are not compared again.  Pairs of leaves that
remain are compared in full, where they are: a task holds the sets of its trees.

Spark deals the trees over its tasks; within a task all trees go down together as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a set's bitmap, children of a node, and pairs of nodes compared at once.
BITS, FANOUT, PAIRS = 2048, 8, 1 << 15
#: A tree whose sets have more members in all is cut into several, and each two of them are a group
#: of their own, so that a task's memory has a limit.
TREE_MEMBERS = 2_000_000


def bitmap(hashes: np.ndarray) -> bytes:
    """A bit for each hash; several may have the same."""
    bits = np.zeros(BITS, dtype=np.uint8)
    bits[(hashes % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


@dataclass
class _Level:
    """Nodes of all trees at the same height; the children of a node are neighbours one level down."""

    tree: np.ndarray
    bits: np.ndarray
    least: np.ndarray  # size
    most: np.ndarray
    spare: np.ndarray  # greatest number of shingles beyond one for each bit
    first_group: np.ndarray
    last_group: np.ndarray
    child: np.ndarray
    children: np.ndarray

    def above(self) -> _Level:
        start = np.flatnonzero(np.append(True, self.tree[1:] != self.tree[:-1]))
        length = np.diff(np.append(start, len(self.tree)))
        rank = np.arange(len(self.tree)) - np.repeat(start, length)
        child = np.flatnonzero(rank % FANOUT == 0)
        return _Level(self.tree[child], np.bitwise_or.reduceat(self.bits, child),
                      np.minimum.reduceat(self.least, child), np.maximum.reduceat(self.most, child),
                      np.maximum.reduceat(self.spare, child),
                      np.minimum.reduceat(self.first_group, child),
                      np.maximum.reduceat(self.last_group, child),
                      child, np.diff(np.append(child, len(self.tree))))

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether a set below one node and a set below the other may be linked and aren't yet."""
        shared = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        shared = np.minimum(shared + np.minimum(self.spare[a], self.spare[b]),
                            np.minimum(self.most[a], self.most[b]))
        one_group = ((self.first_group[a] == self.last_group[a])
                     & (self.first_group[b] == self.last_group[b])
                     & (self.first_group[a] == self.first_group[b]))
        return (((100 + percent) * shared >= percent * (self.least[a] + self.least[b]))
                & (100 * self.most[a] >= percent * self.least[b])
                & (100 * self.most[b] >= percent * self.least[a]) & ~one_group)


def candidate_pairs(tree: np.ndarray, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray,
                    roots: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves that may be linked, from following pairs of nodes down from the roots.

    Leaves are sorted by ``tree`` (0, 1, ...).  ``roots`` holds a pair of trees in each row, maybe
    twice the same.  Leaves of one group give no pair.
    """
    ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    nothing = np.empty(0, dtype=np.int64)
    levels = [_Level(tree, bits, sizes, sizes, sizes - ones, groups, groups, nothing, nothing)]
    while len(levels[-1].tree) > tree[-1] + 1:
        levels.append(levels[-1].above())
    open_pairs = [(len(levels) - 1, roots[:, 0], roots[:, 1])]
    while open_pairs:
        height, a, b = open_pairs.pop()
        if len(a) > PAIRS:
            open_pairs += [(height, a[PAIRS:], b[PAIRS:]), (height, a[:PAIRS], b[:PAIRS])]
            continue
        level = levels[height]
        stay = level.may_link(a, b, percent)
        a, b = a[stay], b[stay]
        if not len(a):
            continue
        if not height:
            yield a, b
            continue
        count = level.children[a] * level.children[b]
        pair = np.repeat(np.arange(len(a)), count)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        wide = level.children[b][pair]
        x, y = level.child[a][pair] + within // wide, level.child[b][pair] + within % wide
        once = (a != b)[pair] | (x <= y)
        open_pairs.append((height - 1, x[once], y[once]))


def _links(sets: list[np.ndarray], groups: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]],
           percent: int) -> list[tuple[int, int]]:
    """Linked pairs among the candidates, one for any two groups."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for left, right in pairs:
        for a, b in zip(left.tolist(), right.tolist()):
            between = tuple(sorted((groups[a], groups[b])))
            if between not in found:
                x, y = sorted((sets[a], sets[b]), key=len)
                place = np.searchsorted(y, x)
                place[place == len(y)] = 0
                shared = int(np.count_nonzero(y[place] == x))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    found[between] = (a, b)
    return list(found.values())


def _traversed(percent: int):
    """Links within each partition, whose rows are sorted by trees that meet each other."""
    def links_of(table: pa.Table) -> pa.RecordBatch:
        nodes = table.column("node").to_pylist()
        groups = np.unique(np.array(table.column("group").to_pylist(), dtype="S16"), return_inverse=True)[1]
        sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in table.column("hashes")]
        bits = np.frombuffer(b"".join(map(bitmap, sets)), np.uint64).reshape(len(sets), -1)
        keys = np.stack([table.column(c).to_numpy() for c in ("band", "one", "other", "part")], axis=1)
        start = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        tree, keys = np.cumsum(start) - 1, keys[start]
        same = np.flatnonzero(keys[:, 1] == keys[:, 2])
        meets = np.flatnonzero((keys[1:, :3] == keys[:-1, :3]).all(axis=1))
        roots = np.concatenate([np.stack([same, same], 1), np.stack([meets, meets + 1], 1)])
        pairs = candidate_pairs(tree, bits, np.array([len(s) for s in sets]), groups, roots, percent)
        links = _links(sets, groups, pairs, percent)
        return pa.RecordBatch.from_arrays([pa.array([nodes[link[side]] for link in links], pa.binary())
                                           for side in (0, 1)], names=["left", "right"])

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "one", "other")], axis=1)
            complete = int(np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))[-1])
            if complete:  # the last group of trees may go on in the next batch
                yield links_of(table.slice(0, complete))
                held = table.slice(complete).to_batches()
        if held:
            yield links_of(pa.Table.from_batches(held))
    return traverse


def tree_links(trees: DataFrame, sets: DataFrame, percent: int, members: int = TREE_MEMBERS
               ) -> DataFrame:
    """Links between texts of different groups that share a tree: left, right.

    ``trees`` has a row for each text in each tree: band, node, size, group.  ``sets`` has node and
    hashes, the sorted members of its set as bytes.  Of many links between two groups at least one
    is returned.
    """
    mixed = (trees.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least != most"))
    # Texts that are alike meet in many trees.  Trees between the same groups become one, so that
    # each set is needed only once for them.
    trees = (trees.join(mixed, "band")
             .select(F.xxhash64("least", "most").alias("band"), "node", "size", "group").distinct())
    parts = trees.groupBy("band").agg(F.floor(F.sum("size") / members).alias("last"))
    rows = (trees.join(parts, "band")
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("last") + 1))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
            .select("band", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"),
                    "part", "group", "size", "node")
            .join(sets, "node"))
    return (rows.repartition("band", "one", "other")
            .sortWithinPartitions("band", "one", "other", "part", "group", "size")
            .mapInArrow(_traversed(percent), "left binary, right binary"))
