"""Choosing documents that read like a target collection, by importance resampling.

Two models count the texts that hold each hashed word: one over the target texts, one over the
whole raw corpus.  A document's log-weight is the sum of ln(target / raw) over its distinct words,
each times the probability that the two counts differ by more than chance.  Chance differences add
up with the square root of a text's length, so the sums of long texts are divided by it.  Gumbel
noise on the log-weights and a top-k cut draw a sample without replacement in proportion to the
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import LOWER_CASE, as_bytes, mix, span_hashes, window_hashes, word_bounds
from postpulse.llm.tables import utf8
from postpulse.session import checkpoint_root

BUCKET_BITS = 18
#: Texts of more distinct n-grams than this count as long.
USUAL_LENGTH = 150
#: Letters, digits and bytes outside ASCII make up words.
_BETWEEN = np.array([not (c >= 128 or chr(c).isalnum()) for c in range(256)])


def ngram_buckets(text: bytes, longest: int, bits: int = BUCKET_BITS) -> np.ndarray:
    """Distinct buckets of the n-grams of up to ``longest`` words of a text, in lower case."""
    data = LOWER_CASE[as_bytes(text)]
    words = span_hashes(data, *word_bounds(data, _BETWEEN))
    grams = [words, *(mix(window_hashes(words, n)) for n in range(2, longest + 1))]
    return np.unique(np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def count_models(texts: DataFrame, longest: int, bits: int = BUCKET_BITS) -> np.ndarray:
    """How many raw (row 0) and target (row 1) texts hold each bucket.

    ``texts`` has the columns text (binary) and is_target.  Each task adds up its own texts, so
    no more than 2**bits rows leave it, and as many reach the driver.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            for text, is_target in zip(batch.column(0), batch.column(1).to_pylist()):
                buckets = ngram_buckets(text.as_py(), longest, bits)
                totals[0, buckets] += 1
                if is_target:
                    totals[1, buckets] += 1
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])],
                                         names=["bucket", "raw", "target"])

    rows = (texts.select("text", "is_target")
            .mapInArrow(count, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toPandas())
    models = np.zeros((2, size))
    models[:, rows["bucket"].astype(int)] = rows[["raw", "target"]].to_numpy().T
    return models


def log_weights(models: np.ndarray, telling: float) -> np.ndarray:
    """ln(target / raw) by bucket, times the probability that the difference is no chance.

    ``telling`` is the share of buckets that are taken to differ before any text is counted.  The
    counts' Poisson likelihood ratio then raises or lowers it, so that little evidence gives a
    small weight and no count is cut off.
    """
    raw, target = models
    if not target.sum():
        return np.zeros(len(raw), dtype=np.float32)
    expected = raw * (target.sum() / raw.sum())
    ratio = np.log((target + 0.5) / (expected + 0.5))
    evidence = target * np.log(np.maximum(target, 1) / np.where(raw, expected, 1)) - target + expected
    chance = np.exp(-evidence) * np.sqrt(expected + 1) / telling
    return (ratio / (1 + chance)).astype(np.float32)


def text_weight(buckets: np.ndarray, weights: np.ndarray) -> float:
    """The log-weight of a text with these buckets."""
    return float(weights[buckets].sum()) / max(1.0, len(buckets) / USUAL_LENGTH) ** 0.5


def gumbel(*key: Column | str) -> Column:
    """Standard Gumbel noise that depends on the key alone."""
    draw = (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(-F.log(draw))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The k-th largest value (k from 1 to the number of rows), by counting in ever finer bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / bins
        if width == 0 or low + width == low:
            return low
        counts = dict(inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
                                     .alias("bin")).count().collect())
        for b in sorted(counts, reverse=True):
            if counts[b] >= k:
                break
            k -= counts[b]
        within = inside.where(F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) == b)
        if counts[b] <= bins:
            return sorted((r[0] for r in within.select(column).collect()), reverse=True)[k - 1]
        low, high = within.agg(F.min(column), F.max(column)).first()


def resample(documents: DataFrame, target_ids: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", sample_size: int | None = None, longest: int = 1,
             telling: float = 0.01, plausible: float = -3.0,
             most_target_rows: int = 20_000) -> DataFrame:
    """A sample of the documents: id, log_weight and the noisy key that chose it.

    ``target_ids`` names target documents by id; at most ``most_target_rows`` of them, chosen
    by hash, train the target model.  The raw model counts every document.  Without a
    ``sample_size`` as many documents are drawn as have a log-weight of ``plausible`` or more.
    Null and empty texts have log-weight 0; equal rows share a key and a fate.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (target_ids.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(most_target_rows)
              .withColumn("is_target", F.lit(True)))
    texts = documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    marked = texts.join(F.broadcast(chosen), "id", "left")  # bounded by most_target_rows
    weights = log_weights(count_models(marked, longest), telling)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [text_weight(ngram_buckets(t.as_py(), longest), weights) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sums, pa.float64())],
                names=["id", "noise", "log_weight"])

    id_type = documents.schema[id_column].dataType.simpleString()
    scored = (texts.withColumn("noise", gumbel("id", "text"))
              .mapInArrow(score, f"id {id_type}, noise double, log_weight double")
              .select(F.col("id").alias(id_column), "log_weight",
                      (F.col("log_weight") + F.col("noise")).alias("key")).checkpoint())
    if sample_size is None:
        sample_size = scored.where(F.col("log_weight") >= plausible).count()
    if not sample_size:
        return scored.limit(0)
    if sample_size >= scored.count():
        return scored
    return scored.where(F.col("key") >= kth_largest(scored, "key", sample_size))
