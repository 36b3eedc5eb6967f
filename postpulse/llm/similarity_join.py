"""All documents whose sets of word n-grams are similar, found by signature trees.

A document is the set of its shingles (a few consecutive words).  Two sets are linked when they
share a given part of their union.  The search is exact, in three steps:

1. A linked set shares most of its shingles, so also some of those with the least hashes.  Sets
   that share too few of them with any other text drop out, which is nearly all unique texts.
2. Of what is left, each set goes to the trees of its rarest shingles, so many that linked sets
   meet in at least one tree.
3. A tree's leaves are sets, each with a bitmap of its shingles.  A node holds the combined (OR)
   bitmap of what is below it and the range of sizes.  Pairs of nodes are followed down from the
   roots, as long as the bits that both have still allow for enough shared shingles.

Before that, each set is compared with the one that it meets in most trees.  This joins nearly all
copies, and nodes know the groups below them, so that pairs within a group need no comparison.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.near_duplicates import (grouped_documents, groups_of_members, shared_buckets,
                                           shingles, text_node)
from postpulse.llm.signature_trees import TREE_MEMBERS
from postpulse.llm.tables import stored, utf8
from postpulse.session import checkpoint_root

#: Percent of a set's shingles that have to be shared for it to stay after the first step.
PROBE = 10


def _share(count, percent: int):
    """The given percentage, rounded up."""
    return (count * percent + 99) // 100


def _dealt(texts: DataFrame, words: int, percent: int, probe: int, bins: int) -> DataFrame:
    """The least shingles of each text (node, text), dealt over bins.

    A row holds those of many texts: per text its node, number of shingles (only in the bin of
    its first shingle, else 0) and how many shingles lie here, and all these shingles.  Two
    linked sets have at least ``probe`` percent of the smaller one's shingles in common here.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, taken, found = [], [], [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingles(text.as_py(), words)
                if size := len(hashes):
                    nodes.append(node)
                    sizes.append(size)
                    found.append(hashes[:size - _share(size, percent) + _share(size, probe)])
                    taken.append(len(found[-1]))
            if not nodes:
                continue
            hashes, owner = np.concatenate(found), np.repeat(np.arange(len(nodes)), taken)
            place = (hashes % np.uint64(bins)).astype(np.int64)
            first = place[np.cumsum(taken) - taken]
            order = np.argsort(place, kind="stable")
            ends = np.searchsorted(place[order], np.arange(bins + 1))
            digests, sizes = np.frombuffer(b"".join(nodes), "V16"), np.array(sizes)
            rows = []
            for i in np.flatnonzero(np.diff(ends)):
                here = order[ends[i]:ends[i + 1]]
                texts_here, counts = np.unique(owner[here], return_counts=True)
                known = np.where(first[texts_here] == i, sizes[texts_here], 0)
                rows.append((int(i), digests[texts_here].tobytes(), known.astype("<i4").tobytes(),
                             counts.astype("<i4").tobytes(), hashes[here].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + 4 * [pa.binary()])],
                names=["bin", "nodes", "sizes", "counts", "hashes"])

    return texts.mapInArrow(deal, "bin int, nodes binary, sizes binary, counts binary, hashes binary")


def _shared_in_bin(table: pa.Table) -> pa.Table:
    """For each text of a bin its shingles that other texts have too, with their number of texts."""
    nodes, sizes, counts, hashes = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        for name, kind in (("nodes", "S16"), ("sizes", "<i4"), ("counts", "<i4"), ("hashes", "<u8")))
    _, once = np.unique(nodes, return_index=True)  # copies of a text have equal nodes
    first = np.zeros(len(nodes), dtype=bool)
    first[once] = True
    owner = np.repeat(np.arange(len(nodes)), counts)
    kept = first[owner]
    owner, hashes = owner[kept], hashes[kept]
    _, which, texts = np.unique(hashes, return_inverse=True, return_counts=True)
    texts = texts[which]
    shared = texts > 1
    per_text = np.bincount(owner[shared], minlength=len(nodes))
    told = np.flatnonzero(first & ((per_text > 0) | (sizes > 0)))
    digests = nodes.view("V16")
    values = pa.StructArray.from_arrays(
        [pa.array(texts[shared], pa.int64()), pa.array(hashes[shared].view(np.int64))],
        names=["texts", "shingle"])
    offsets = np.append(0, np.cumsum(per_text[told])).astype(np.int32)
    return pa.table([pa.array([digests[i].tobytes() for i in told], pa.binary()),
                     pa.array(sizes[told], pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                    names=["node", "size", "shared"])


def _shared_shingles(texts: DataFrame, words: int, percent: int, probe: int, bins: int) -> DataFrame:
    """Rows of node, size and shared: each text has several, whose sizes add up to its own."""
    return (_dealt(texts, words, percent, probe, bins).groupBy("bin")
            .applyInArrow(_shared_in_bin, "node binary, size bigint, "
                                          "shared array<struct<texts:bigint,shingle:bigint>>"))


def _bins(texts: DataFrame) -> int:
    """So many that the shingles of a bin fit in a task's memory, whatever the size of the table."""
    size = texts.select(F.sum(F.length("text"))).first()[0] or 0
    return max(32, size // (64 << 20))


def _rarest(shared: DataFrame, percent: int) -> DataFrame:
    """Each text's rarest shingles, without those of no other text: node, n_shingles, bands.

    Shingles are ordered by their number of texts.  So many are taken that two linked sets have
    one in common.  A text that has none of them left can't be linked and drops out.
    """
    size, found = F.col("n_shingles"), F.col("found")
    spare = size - F.floor((size * percent + 99) / 100) + 1 - (size - F.size(found))
    return (shared.groupBy("node").agg(F.sum("size").alias("n_shingles"),
                                       F.sort_array(F.flatten(F.collect_list("shared"))).alias("found"))
            .withColumn("spare", F.least(spare, F.size(found)).cast("int")).where("spare > 0")
            .select("node", "n_shingles", F.slice("found", F.lit(1), F.col("spare"))["shingle"]
                    .alias("bands")))


def similar_texts(documents: DataFrame, text_column: str = "text", shingle_words: int = 5,
                  percent: int = 80, tree_members: int = TREE_MEMBERS) -> DataFrame:
    """One row per distinct text that has words: node (see ``text_node``), n_shingles and group.

    Two texts are linked when their shingle sets share at least ``percent`` of their union; a group
    is all that links connect, named by one of its nodes.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(text_node(text_column).alias("node"), utf8(text_column).alias("text"))
    bins = _bins(texts)
    counted = stored(_shared_shingles(texts, shingle_words, percent, PROBE, bins)
                     .groupBy("node").agg(F.sum("size").alias("size"),
                                          F.sum(F.size("shared")).alias("shared")))
    smallest = F.floor((F.col("size") * percent + 99) / 100)  # of all that may be linked
    likely = counted.where(F.col("shared") >= F.floor((smallest * PROBE + 99) / 100)).select("node")
    texts = stored(texts.join(likely, "node", "left_semi").dropDuplicates(["node"]))
    sets = stored(_rarest(_shared_shingles(texts, shingle_words, percent, percent, bins), percent))
    groups = groups_of_members(shared_buckets(sets), texts, shingle_words, percent, tree_members)
    return (counted.join(groups, "node", "left")
            .select("node", F.col("size").alias("n_shingles"), F.coalesce("group", "node").alias("group")))


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      **options) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id that links reach from the document, its own included; the
    document with that id is kept.  A null, empty or blank text has no shingles and is linked with
    nothing.  Rows that repeat a text belong together; a null id never names a group that has
    another.  ``options`` are those of ``similar_texts``.
    """
    return grouped_documents(documents, similar_texts(documents, text_column, **options),
                             id_column, text_column)
