"""The streaming analyses: trends, sentiment and alerts over the post topic.

Each analysis is one streaming DataFrame built from the batch functions.  Every
sink runs as its own query with its own checkpoint, so a restart resumes each
sink's offsets (and, for trends, its window state) independently.  Sinks write
through ``foreachBatch`` with idempotent table writes (``sinks``).

Where results go is up to the caller: ``sinks`` gives the sinks for topics and serving tables and
the checkpoint of each query (``FolderSinks`` or ``ServiceSinks``).

Triggers default to every 10 seconds; ``AVAILABLE_NOW`` processes what is
available and stops, which batch back-fills and tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import alerts as alert_ops
from postpulse.operators import records as rec
from postpulse.operators import sentiment as sentiment_ops
from postpulse.operators import serving as serving_ops
from postpulse.operators import trends as trend_ops
from postpulse.operators.activity import SESSION_GAP_SECONDS
from postpulse.operators.posts import prepare_posts, with_event_time
from postpulse.schemas import ALERTS_TOPIC, POST_FIELDS, SENTIMENT_TOPIC, TRENDS_TOPIC
from postpulse.streaming.keyed_table import KeyedTable
from postpulse.streaming.sinks import (
    TOPIC_FOLDER_SCHEMA,
    BatchCounter,
    BatchSink,
    FolderSinks,
    counted,
    read_written,
)

TREND_TABLE, SENTIMENT_TABLE = "trending_hashtags", "sentiment_analysis"
ALERT_TABLE, OUTBOX_TABLE, COUNTS_TABLE = "alert_events", "alert_outbox", "micro_batch_counts"

EVERY_10_SECONDS = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}


def start_query(df: DataFrame, name: str, sink: BatchSink, checkpoint: str, trigger: dict,
                output_mode: str = "append") -> StreamingQuery:
    return (df.writeStream.queryName(name)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(**trigger)
            .start())


def trend_updates(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running window totals above the threshold, from post records.

    Without a watermark no post is ever too late and window state grows
    without bound; ``watermark`` (e.g. "1 minute") bounds the state and drops
    posts older than the watermark allows.
    """
    posts = prepare_posts(records)
    if watermark:
        posts = posts.withWatermark("event_time", watermark)
    return trend_ops.trending_windows(posts)


def start_trend_detection(records: DataFrame, sinks: FolderSinks,
                          trigger: dict = EVERY_10_SECONDS, watermark: str | None = None,
                          counter: BatchCounter | None = None) -> list[StreamingQuery]:
    """Trend changelog to the trend topic, and trend rows to the serving table."""
    trends = trend_updates(records, watermark)
    topic_rows = rec.encode_trend_events(trends)
    table_rows = (serving_ops.trend_rows(trends)
                  .withColumn("total_posts", F.col("total_posts").cast("int"))
                  .withColumn("created_at", F.current_timestamp()))
    return [
        start_query(topic_rows, "trend_topic",
                    counted("trend_topic", sinks.topic(TRENDS_TOPIC), counter),
                    sinks.checkpoint("trend_topic"), trigger, "update"),
        start_query(table_rows, "trend_table",
                    counted("trend_table", sinks.table(TREND_TABLE), counter),
                    sinks.checkpoint("trend_table"), trigger, "update"),
    ]


def start_sentiment_analysis(records: DataFrame, sinks: FolderSinks,
                             trigger: dict = EVERY_10_SECONDS,
                             counter: BatchCounter | None = None) -> list[StreamingQuery]:
    """Sentiment events to their topic, and labelled rows to the serving table."""
    scored = sentiment_ops.classify_posts(rec.decode_posts(records))
    table_rows = serving_ops.sentiment_rows(scored).withColumn(
        "created_at", F.current_timestamp())
    return [
        start_query(rec.encode_sentiment_events(scored), "sentiment_topic",
                    counted("sentiment_topic", sinks.topic(SENTIMENT_TOPIC), counter),
                    sinks.checkpoint("sentiment_topic"), trigger, "append"),
        start_query(table_rows, "sentiment_table",
                    counted("sentiment_table", sinks.table(SENTIMENT_TABLE), counter),
                    sinks.checkpoint("sentiment_table"), trigger, "append"),
    ]


def start_alert_detection(records: DataFrame, sinks: FolderSinks, recipient: str,
                          trigger: dict = EVERY_10_SECONDS,
                          counter: BatchCounter | None = None) -> list[StreamingQuery]:
    """Alerts to their topic, the serving table and the notification outbox."""
    alerts = alert_ops.detect_alerts(rec.decode_posts(records))
    table_rows = alert_ops.alert_rows(alerts).withColumn("created_at", F.current_timestamp())
    notes = alert_ops.alert_notifications(alerts, recipient)
    return [
        start_query(rec.encode_alert_events(alerts), "alert_topic",
                    counted("alert_topic", sinks.topic(ALERTS_TOPIC), counter),
                    sinks.checkpoint("alert_topic"), trigger, "append"),
        start_query(table_rows, "alert_table",
                    counted("alert_table", sinks.table(ALERT_TABLE), counter),
                    sinks.checkpoint("alert_table"), trigger, "append"),
        start_query(notes, "alert_outbox",
                    counted("alert_outbox", sinks.table(OUTBOX_TABLE), counter),
                    sinks.checkpoint("alert_outbox"), trigger, "append"),
    ]


def start_all(records: DataFrame, sinks: FolderSinks, recipient: str,
              trigger: dict = EVERY_10_SECONDS, watermark: str | None = None,
              count_batches: bool = True) -> list[StreamingQuery]:
    """Starts the three analyses with all seven sinks over one post stream."""
    counter = BatchCounter(sinks.table_path(COUNTS_TABLE)) if count_batches else None
    return (start_trend_detection(records, sinks, trigger, watermark, counter)
            + start_sentiment_analysis(records, sinks, trigger, counter)
            + start_alert_detection(records, sinks, recipient, trigger, counter))


def await_all(spark: SparkSession, queries: list[StreamingQuery],
              until_all_done: bool = True) -> None:
    """Waits on the queries together and re-raises the first failure.

    With continuous triggers the call returns when one of the queries stops or
    fails; the others are then stopped as well.  With ``availableNow`` every query ends by
    itself and all are awaited.
    """
    if until_all_done:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    else:
        while all(q.isActive for q in queries):
            spark.streams.resetTerminated()  # else a query that ended earlier ends the wait
            spark.streams.awaitAnyTermination(60)
        for q in queries:
            q.stop()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()


def query_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a stream remembers: a key and a value for each group, as of its last micro-batch."""
    return spark.read.format("statestore").load(checkpoint).select("key", "value")


def decode_trend_topic(spark: SparkSession, path: str) -> DataFrame:
    """Trend changelog records written by the trend stream, decoded, with time and batch id."""
    schema = ("hashtag string, post_count bigint, total_likes bigint, "
              "window_start timestamp, window_end timestamp")
    parsed = F.from_json(F.col("value").cast("string"), schema,
                         {"timestampFormat": rec.WIRE_TIMESTAMP_FORMAT})
    return (read_written(spark, path, TOPIC_FOLDER_SCHEMA)
            .select("timestamp", "batch_id", parsed.alias("t")).select("timestamp", "batch_id", "t.*"))


def final_trends(spark: SparkSession, trend_topic_path: str) -> DataFrame:
    """The last emitted running total of every trending window."""
    events = decode_trend_topic(spark, trend_topic_path)
    best = F.max(F.struct("timestamp", "batch_id", "post_count", "total_likes", "window_end"))
    return (events.groupBy("hashtag", "window_start").agg(best.alias("b"))
            .select("hashtag", "window_start", "b.window_end", "b.post_count",
                    "b.total_likes"))


def start_keyed_table(updates: DataFrame, table: KeyedTable, name: str, checkpoint: str,
                      trigger: dict = EVERY_10_SECONDS, output_mode: str = "update"
                      ) -> StreamingQuery:
    """Keep a table with one row per key up to date with what a stream emits."""
    return start_query(updates, name, table.write, checkpoint, trigger, output_mode)


def first_arrivals(records: DataFrame) -> DataFrame:
    """The first arrival of each distinct record of a stream: key, value, arrival, partition, offset.

    Producers send a record again when they miss its receipt; records with equal key and value are
    one.  Use it in update mode.  The state holds each distinct record once, with where it first
    arrived, so later batches and restarts recognise it.  A retry emits nothing, unless it arrived
    before the one that was emitted, because the stream was not read in order of arrival.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "read_at")).alias("first")
    return (records.withColumn("read_at", F.current_timestamp())  # the same for a whole batch
            .groupBy("key", "value").agg(first)
            .where(F.col("first.read_at") == F.current_timestamp())
            .select("key", "value", F.col("first.timestamp").alias("arrival"), "first.partition",
                    "first.offset"))


def record_digest() -> F.Column:
    """A digest of a record's key and value; null and empty ones differ."""
    parts = [F.coalesce(F.hex(c), F.lit("-")) for c in ("key", "value")]
    return F.sha2(F.concat_ws(":", *parts), 256)


DISTINCT_RECORD_SCHEMA = T.StructType(
    [T.StructField("record", T.StringType()), T.StructField("arrival", T.TimestampType()),
     T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def distinct_records_table(spark: SparkSession, path: str, columns: T.StructType) -> KeyedTable:
    """A table of what first arrivals hold, with one row per distinct record."""
    return KeyedTable(spark, path, T.StructType(DISTINCT_RECORD_SCHEMA.fields + columns.fields),
                      ["record"], ["arrival", "partition", "offset"], first_wins=True)


def stored_posts(records: DataFrame) -> DataFrame:
    """Rows of the table of raw posts, each post once: see ``first_arrivals``.

    Records of which no field can be read are left out.  ``hashtags`` holds the post's own hashtag
    field, if it has one; tags inside its text are not taken.
    """
    first = first_arrivals(records).withColumn("record", record_digest())
    posts = with_event_time(rec.decode_posts(first, keep=("record", "arrival", "partition", "offset")))
    some = F.coalesce(*[F.col(f) for f in POST_FIELDS]).isNotNull()
    return posts.where(some).select(
        "record", "arrival", "partition", "offset", F.col("user").alias("username"), "text",
        F.array_compact(F.array("hashtag")).alias("hashtags"), F.col("event_time").alias("timestamp"))


RAW_POST_SCHEMA = T.StructType(
    [T.StructField("username", T.StringType()), T.StructField("text", T.StringType()),
     T.StructField("hashtags", T.ArrayType(T.StringType())),
     T.StructField("timestamp", T.TimestampType())])


def closed_sessions(posts: DataFrame, delay: str = "6 hours",
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's posts, emitted once the watermark has closed them.

    ``posts`` have ``user`` and ``event_time`` in whole seconds.  A session ends when ``gap_seconds``
    pass without a post.  The watermark trails the latest post by ``delay``; a session is emitted,
    and its state dropped, when it lies beyond the session's end.  Use it in append mode.
    Posts older than the watermark are dropped.
    """
    # Spark joins posts that are exactly a gap apart; half a second less keeps them apart.
    window = F.session_window("event_time", f"{gap_seconds * 1000 - 500} milliseconds")
    return (posts.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .groupBy("user", window.alias("session"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .select("user", F.col("session.start").alias("session_start"),
                    (F.col("session.end") + F.expr("INTERVAL 500 MILLISECONDS")).alias("session_end"),
                    "posts"))


def overdue_messages(messages: DataFrame, receipts: DataFrame, limit: str = "15 minutes") -> DataFrame:
    """Outbox messages that were not delivered within ``limit``, emitted once that is certain.

    A message is certain to be overdue when both streams have passed its deadline; it is emitted then
    and its state dropped.  Messages arrive in order of ``created_at``, receipts in order of
    ``reported_at``, in whole milliseconds.  Use it in append mode.  A receipt may come before its
    message, so the state keeps the id and time of each delivery.
    """
    # Spark drops rows that are no later than the watermark.  Clocks that run a microsecond ahead keep
    # rows as old as the latest of the batch before; a watermark has whole milliseconds.
    ahead, wait = F.expr("INTERVAL 0.000001 SECONDS"), F.expr(f"INTERVAL {limit}")
    sent = (messages.where("created_at IS NOT NULL")
            .select("message_id", "username", "recipient", "created_at",
                    (F.col("created_at") + ahead).alias("sent_clock"))
            .withWatermark("sent_clock", "0 seconds"))
    # All receipts move the clock: a filter that names its column stays behind the watermark.
    delivered = (receipts.where("message_id IS NOT NULL AND reported_at IS NOT NULL")
                 .select(F.col("message_id").alias("receipt_for"), "status",
                         (F.col("reported_at") + ahead).alias("receipt_clock"))
                 .withWatermark("receipt_clock", "0 seconds")
                 .where(F.when(F.col("status") == "delivered", F.col("receipt_clock")).isNotNull())
                 .drop("status"))
    in_time = F.col("receipt_clock") < F.col("created_at") + wait + F.expr("INTERVAL 0.001 SECONDS")
    return (sent.join(delivered, (F.col("message_id") == F.col("receipt_for")) & in_time, "left")
            .where("receipt_for IS NULL")
            .select("message_id", "username", "recipient", "created_at",
                    # Made from the clock, as Spark forgets messages only if the join still has it.
                    (F.col("sent_clock") - ahead + wait).alias("deadline")))
