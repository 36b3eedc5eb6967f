"""Groups of nearly equal documents by MinHash.

A document is the set of its shingles (a few consecutive words).  One-permutation hashing cuts
the hash range into bins and keeps the least hash of each, from a single hash per shingle; empty
bins borrow from full ones by optimal densification, so that two sets agree in a bin with a
probability equal to their similarity, also when they are small.  Bins are joined into bands, and
texts that agree in a whole band share a bucket.

Each text is first compared with one other only, a centre of its buckets that it shares most of
them with.  These star-shaped edges join nearly all copies, whatever the size of a bucket.  What is
left are texts of different groups that share a bucket; of these, bitmaps of their shingles rule
out most before the texts are read again.  Every pair is confirmed on the full sets.
Equal texts are one text from the start, whatever their number.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (LOWER_CASE, as_bytes, mix, span_hashes, window_hashes,
                                   word_bounds)
from postpulse.llm.signature_trees import TREE_MEMBERS, tree_links
from postpulse.llm.tables import packed, stored, utf8
from postpulse.operators.graph import connected_components
from postpulse.session import checkpoint_root

BANDS, ROWS = 32, 6


def shingles(text: bytes, n: int) -> np.ndarray:
    """The sorted, distinct hashes of n consecutive words, in lower case (A-Z only).

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    data = LOWER_CASE[as_bytes(text)]
    words = span_hashes(data, *word_bounds(data))
    return np.unique(window_hashes(words, max(1, min(n, len(words)))))


def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which it tries them when it is empty."""
    tries = np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins)
    return mix(tries + np.uint64(1)).argsort(axis=1)


def signature(hashes: np.ndarray, bins: int, donors: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin takes that of its first full donor."""
    place = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    full, first = np.unique(place, return_index=True)  # hashes are sorted
    values = np.zeros(bins, dtype=np.uint64)
    values[full] = hashes[first]
    is_full = np.zeros(bins, dtype=bool)
    is_full[full] = True
    empty = np.flatnonzero(~is_full)
    if len(empty):
        values[empty] = values[donors[empty, is_full[donors[empty]].argmax(axis=1)]]
    return values


def band_keys(hashes: np.ndarray, bands: int, rows: int, donors: np.ndarray) -> np.ndarray:
    values = signature(hashes, bands * rows, donors).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
    return keys


def _sketched(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Number of shingles and band keys of each distinct text (node, text)."""
    def sketch(batches):
        donors, seen = _donors(bands * rows), set()
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node in seen:  # a copy of another text of this task
                    continue
                seen.add(node)
                found = shingles(text.as_py(), n)
                nodes.append(node)
                sizes.append(len(found))
                keys.append(band_keys(found, bands, rows, donors).view(np.int64)
                            if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["node", "n_shingles", "bands"])

    return (texts.mapInArrow(sketch, "node binary, n_shingles bigint, bands array<bigint>")
            .dropDuplicates(["node"]))


def text_sets(texts: DataFrame, n: int) -> DataFrame:
    """The shingles of each text (node, text), for ``signature_trees``."""
    def sketch(batches):
        for batch in batches:
            sets = [shingles(text.as_py(), n).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             names=["node", "hashes"])
    return texts.mapInArrow(sketch, "node binary, hashes binary")


def similar(n: int, percent: int):
    """A function of two texts: whether their shingle sets share so much of their union."""
    @F.pandas_udf("boolean")
    def confirm(left: pd.Series, right: pd.Series) -> pd.Series:
        shingles_of = lru_cache(maxsize=8)(shingles)  # joined rows repeat one side in a row

        def alike(a: bytes, b: bytes) -> bool:
            x, y = shingles_of(a, n), shingles_of(b, n)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= percent * (len(x) + len(y) - shared)
        return pd.Series([alike(a, b) for a, b in zip(left, right)], dtype=bool)
    return confirm


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """Texts in buckets that they share with others: bucket, node, size and n, the bucket's texts."""
    members = sketches.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("size"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(shared, "bucket")


def first_pairs(members: DataFrame, percent: int) -> DataFrame:
    """For each text the centre that it shares most buckets with: left and right.

    ``members`` is what ``shared_buckets`` gives.  A bucket's centre is its text that meets most
    others over all its buckets: of many edited copies that is the original, which resembles them
    more than they do each other.
    """
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    centres = (members.join(met, "node").groupBy("bucket")
               .agg(F.max(F.struct("met", "node", "size")).alias("centre")))
    comparable = (100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size"))
    return (members.join(centres, "bucket")
            .where((F.col("node") != F.col("centre.node")) & comparable)
            .groupBy("node", "centre").agg(F.count(F.lit(1)).alias("met"))
            .groupBy("node").agg(F.max(F.struct("met", "centre")).alias("best"))
            .select(F.least("node", "best.centre.node").alias("left"),
                    F.greatest("node", "best.centre.node").alias("right")).distinct())


def _linked(pairs: DataFrame, texts: DataFrame, confirm) -> DataFrame:
    return (pairs.join(texts.toDF("left", "left_text"), "left")
            .join(texts.toDF("right", "right_text"), "right")
            .where(confirm("left_text", "right_text")).select("left", "right"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after links between texts: node and group."""
    joined = (links.join(groups.toDF("left", "a"), "left").join(groups.toDF("right", "b"), "right")
              .select("a", "b"))
    merged = connected_components(joined, "a", "b").withColumnRenamed("node", "group")
    return (groups.join(merged, "group", "left")
            .select("node", F.coalesce("component", "group").alias("group")))


def groups_of_members(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int,
                      tree_members: int = TREE_MEMBERS) -> DataFrame:
    """Groups of linked texts among those that share buckets: node and group.

    First each text is compared with one centre, which joins nearly all copies.  Then all other
    texts of different groups that share a bucket are compared, but for those that bitmaps of
    their shingles rule out (see ``signature_trees``).  ``texts`` has node and text of all members.
    """
    confirm = similar(shingle_words, percent)
    groups = texts.select("node", F.col("node").alias("group"))
    groups = _merged(groups, _linked(first_pairs(members, percent), texts, confirm)).checkpoint()
    trees = members.select(F.col("bucket").alias("band"), "node", "size").join(groups, "node")
    return _merged(groups, tree_links(trees, text_sets(texts, shingle_words), percent, tree_members))


def text_node(text: Column | str) -> Column:
    """A key that equal texts share: the 16 bytes of their MD5 sum."""
    return F.unhex(F.md5(utf8(text)))


def near_duplicate_texts(documents: DataFrame, text_column: str = "text", shingle_words: int = 5,
                         percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per distinct text: node (see ``text_node``), n_shingles and group.

    Two texts are linked when their shingle sets share at least ``percent`` of their union;
    a group is all that links connect, named by its smallest node.  A text without words has
    n_shingles 0 and is linked with nothing.  Null texts count as empty.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(text_node(text_column).alias("node"), utf8(text_column).alias("text"))
    sketches = stored(_sketched(texts, shingle_words, bands, rows))
    members = stored(shared_buckets(sketches))
    texts = stored(texts.join(members.select("node").distinct(), "node", "left_semi")
                   .dropDuplicates(["node"]))
    groups = groups_of_members(members, texts, shingle_words, percent)
    return (sketches.join(groups, "node", "left")
            .select("node", "n_shingles", F.coalesce("group", "node").alias("group")))


def near_duplicate_documents(documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", **options) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id of the document's group; the document with that id is
    kept.  A document without words is a group of its own.  Rows that repeat an id share its
    fate.  ``options`` are those of ``near_duplicate_texts``.
    """
    return grouped_documents(documents, near_duplicate_texts(documents, text_column, **options),
                             id_column, text_column)


def grouped_documents(documents: DataFrame, texts: DataFrame, id_column: str, text_column: str
                      ) -> DataFrame:
    """One row per document, as in ``near_duplicate_documents``, from the groups of their texts."""
    rows = (documents.select(F.col(id_column).alias("id"), text_node(text_column).alias("node"))
            .join(texts, "node", "left").fillna(0, "n_shingles"))
    least = (rows.where("n_shingles > 0").groupBy("group")
             .agg(F.min("id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.join(least, "group", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, component)
                        .otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     **options) -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    The one with the smallest id stays (ids before null, then the smallest text hash).
    Documents without words all stay; rows that repeat both id and text count as copies.
    """
    texts = near_duplicate_texts(documents, text_column, **options).where("n_shingles > 0")
    order = F.struct(F.col("id").isNull(), "id", "node")
    chosen = (documents.select(F.col(id_column).alias("id"), text_node(text_column).alias("node"))
              .join(texts, "node").groupBy("group").agg(F.min(order).alias("first"))
              .select("first.id", "first.node"))
    rows = documents.select(packed(documents).alias("row"), F.col(id_column).alias("id"),
                            text_node(text_column).alias("node"))
    silent = rows.join(texts.select("node"), "node", "left_anti").select("row.*")
    same = rows["id"].eqNullSafe(chosen["id"]) & (rows["node"] == chosen["node"])
    kept = rows.join(chosen, same, "left_semi").dropDuplicates(["node"]).select("row.*")
    return kept.unionByName(silent)
