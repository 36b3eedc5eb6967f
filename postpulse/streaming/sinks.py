"""Micro-batch sinks for ``foreachBatch``.

Every sink is a callable ``(batch_df, batch_id) -> None``.  Table sinks are
idempotent by batch id: rows land in the ``batch_id=<n>`` partition of a
Parquet table written with dynamic partition overwrite, so a micro-batch that
is replayed after a failure replaces its own earlier output instead of adding
to it.  Errors propagate, so a failed write fails the micro-batch and the
query retries it from its checkpoint rather than losing rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postpulse.session import path_exists

#: The session property that holds the running stream's id.
STREAM_ID = "sql.streaming.queryId"

BatchSink = Callable[[DataFrame, int], None]


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          extra_partitions: dict[str, str] | None = None,
                          run: str | None = None) -> None:
    """Writes ``df`` as one (run, batch_id) partition of a Parquet table, replacing an
    earlier write of the same partition only.

    Batch ids start again at 0 with a new checkpoint.  ``run`` tells such runs apart: it is
    the id of the stream, which Spark keeps in the checkpoint, unless given.
    """
    run = run or df.sparkSession.sparkContext.getLocalProperty(STREAM_ID) or "none"
    out = df.withColumns({"run": F.lit(run), "batch_id": F.lit(batch_id).cast("bigint")})
    cols = ["run", "batch_id"]
    for name, value in (extra_partitions or {}).items():
        out = out.withColumn(name, F.lit(value))
        cols.insert(0, name)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols)
     .parquet(path))


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What sinks wrote to a folder; empty if they had nothing to write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class BatchCounter:
    """Records the rows each sink wrote in each non-empty micro-batch.

    Rows go to a Parquet table (sink, batch_id, rows), idempotent like the
    sinks themselves.
    """

    def __init__(self, path: str):
        self.path = path

    def record(self, spark, sink: str, batch_id: int, rows: int) -> None:
        df = spark.createDataFrame([(sink, rows)], "sink string, rows bigint")
        write_batch_partition(df.drop("sink"), self.path, batch_id, {"sink": sink})

    def read(self, spark) -> DataFrame:
        return read_written(spark, self.path, "rows bigint, sink string, batch_id bigint").select(
            "sink", "batch_id", "rows")


def counted(name: str, write: BatchSink, counter: BatchCounter | None = None) -> BatchSink:
    """Wraps a write so that the row counts of non-empty batches are recorded.

    Rows are counted while they are written.  Empty batches are written as well, so that a quiet
    stream still has a table.
    """
    if counter is None:
        return write

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        written = Observation()
        write(batch_df.observe(written, F.count(F.lit(1)).alias("rows")), batch_id)
        if rows := written.get.get("rows"):
            counter.record(batch_df.sparkSession, name, batch_id, rows)
    return sink


#: Columns of a topic that a folder sink writes.
TOPIC_FOLDER_SCHEMA = ("key binary, value binary, topic string, timestamp timestamp, run string, "
                       "batch_id bigint")


def topic_folder_sink(path: str, topic: str) -> BatchSink:
    """Publishes [key, value] records, with the time of writing, to a topic kept as a folder."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.select(F.col("key").cast("binary").alias("key"),
                                  F.col("value").cast("binary").alias("value"),
                                  F.lit(topic).alias("topic"),
                                  F.current_timestamp().alias("timestamp"))
        write_batch_partition(records, path, batch_id)
    return write


def kafka_topic_sink(bootstrap_servers: str, topic: str) -> BatchSink:
    """Publishes [key, value] records to Kafka (at least once).

    Needs the Kafka connector on the classpath.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        (batch_df.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .save())
    return write


def table_folder_sink(path: str, run: str | None = None) -> BatchSink:
    """Appends rows to a serving table kept as a Parquet folder, idempotently."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch_df, path, batch_id, run=run)
    return write


def jdbc_table_sink(url: str, table: str,
                    properties: dict[str, str] | None = None) -> BatchSink:
    """Appends rows to a JDBC table (at least once: a replay appends again)."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").jdbc(url, table, properties=properties or {})
    return write


class FolderSinks:
    """Topics, serving tables and checkpoints as folders below a root; no rows are written twice."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/topics/{topic}"

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def topic(self, topic: str) -> BatchSink:
        return topic_folder_sink(self.topic_path(topic), topic)

    def table(self, table: str) -> BatchSink:
        return table_folder_sink(self.table_path(table))


class ServiceSinks(FolderSinks):
    """Topics on a Kafka broker and tables in a database; checkpoints stay below the root.

    Both take a batch again when it is replayed after a failure.
    """

    def __init__(self, root: str, bootstrap_servers: str, database_url: str,
                 database_properties: dict[str, str] | None = None):
        super().__init__(root)
        self.bootstrap_servers, self.database_url = bootstrap_servers, database_url
        self.database_properties = database_properties

    def topic(self, topic: str) -> BatchSink:
        return kafka_topic_sink(self.bootstrap_servers, topic)

    def table(self, table: str) -> BatchSink:
        return jdbc_table_sink(self.database_url, table, self.database_properties)
