"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), runs its operator over the whole table and returns
compact columns, with digests instead of long lists, so that results are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import decontamination
from postpulse.llm import near_duplicates as near
from postpulse.llm import (importance_sampling, line_templates, packing, personal_data,
                           quality_rules, repeated_passages, secrets, sharding, similarity_join)
from postpulse.llm.tables import read_table, utf8


def _spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_digest(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}")
              for k in base_kinds]
    return found.select("doc_id", *counts, F.sha2(_spans(base), 256).alias("base_sha256"),
                        _spans(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words shared with benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    found = decontamination.find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return (documents.select("doc_id", decontamination.text_key("text").alias("text_key"))
            .join(found, "text_key")
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, its place there, and its shard if there were 17."""
    text = utf8("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.SIXTEEN_SHARDS
    placed = sharding.assign_shards(rows, "doc_id", tree)
    placed = sharding.assign_shards(placed, "doc_id", sharding.with_new_region(tree, 16),
                                    "grown_shard")
    return sharding.number_within_shards(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_digest(found, ("email", "ip", "card", "phone"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_digest(found, ("assign", "access", "hex"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  os.environ["TOKENIZER_DIR"])


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that read like those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return (importance_sampling.resample(read_table(spark, data_dir, "documents"), good)
            .withColumn("kept", F.lit(True)))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as boilerplate, and the SHA-256 of what is left."""
    found = line_templates.count_recurring_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(utf8("text"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), "kept")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere."""
    found = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs share 80 % of their union."""
    return near.near_duplicate_documents(read_table(spark, data_dir, "documents"),
                                         shingle_words=2, percent=80)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word strings share 80 % of their union."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents")).drop("kept")
