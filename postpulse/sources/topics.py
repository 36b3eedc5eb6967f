"""Topic sources.

``read_topic`` gives every retained record of a topic as a bounded table, the
way the batch reports read it (earliest to latest offset in every partition).
``stream_topic`` gives the same records as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.schemas import TOPIC_RECORD_SCHEMA
from postpulse.session import file_system


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic stored as Parquet record files."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka's own columns under the names that topic records have here."""
    return (df.withColumnRenamed("timestampType", "timestamp_type")
            .select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields]))


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All retained records of a Kafka topic, earliest to latest offsets.

    Needs the Kafka connector on the classpath.
    """
    return kafka_records(
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def _is_file(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isFile()


def stream_topic(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream; see ``stream_files``."""
    return stream_files(spark, path, TOPIC_RECORD_SCHEMA, max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows as a stream from a folder (or single file) of Parquet files.

    New files are picked up as they land; ``max_files_per_trigger`` bounds the
    size of one micro-batch.
    """
    if path.endswith("/*"):
        pass
    elif _is_file(spark, path):
        # A file stream lists a folder; a one-character glob class selects
        # exactly this file without making its parent the base path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a stream.  A first start begins at the latest offset."""
    return kafka_records(
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())
