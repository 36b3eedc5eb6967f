"""From raw documents to token sequences for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.  Stages
are written as Parquet and read again, so a lost executor costs no more than the current one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.line_templates import drop_recurring_lines
from postpulse.llm.near_duplicates import keep_one_of_each
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality_rules import keep_good_documents
from postpulse.llm.tables import read_table
from postpulse.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return drop_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack these into sequences of tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
