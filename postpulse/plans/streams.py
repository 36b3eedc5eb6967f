"""Streaming jobs run to completion over the stored topics.

Each job streams the topic's own files with ``availableNow`` into its sinks, under a fresh run
folder in the session's checkpoint folder, and returns what the sinks hold at the end.  This is the
code path of a continuously triggered deployment; only the trigger differs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import activity
from postpulse.operators import alerts as alert_ops
from postpulse.operators import records as rec
from postpulse.operators import trends as trend_ops
from postpulse.operators.posts import prepare_posts
from postpulse.plans import tables
from postpulse.plans.alerts import DEFAULT_RECIPIENT
from postpulse.schemas import (
    ALERT_EVENT_SCHEMA,
    ALERTS_TOPIC,
    SENTIMENT_EVENT_TEXT_SCHEMA,
    SENTIMENT_TOPIC,
    TREND_EVENT_FULL_SCHEMA,
    TRENDS_TOPIC,
)
from postpulse.session import run_folder
from postpulse.sources import stream_files, stream_topic
from postpulse.streaming import jobs
from postpulse.streaming.keyed_table import KeyedTable
from postpulse.streaming.sinks import (
    TOPIC_FOLDER_SCHEMA,
    BatchCounter,
    FolderSinks,
    read_written,
    table_folder_sink,
)

SENTIMENT_TABLE_SCHEMA = ("text string, sentiment string, confidence double, timestamp timestamp, "
                          "created_at timestamp, run string, batch_id bigint")


def _stream(spark: SparkSession, data_dir: str, table: str = "post_records") -> DataFrame:
    return stream_topic(spark, tables.table_path(data_dir, table))


def _sinks(spark: SparkSession, name: str) -> FolderSinks:
    return FolderSinks(run_folder(spark, name))


def trend_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final window totals of the trend stream, read back from its topic sink."""
    sinks = _sinks(spark, "trend-detection")
    jobs.await_all(spark, jobs.start_trend_detection(_stream(spark, data_dir), sinks,
                                                     jobs.AVAILABLE_NOW))
    return jobs.final_trends(spark, sinks.topic_path(TRENDS_TOPIC))


def sentiment_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with text as the sentiment stream published it."""
    sinks = _sinks(spark, "sentiment-analysis")
    jobs.await_all(spark, jobs.start_sentiment_analysis(_stream(spark, data_dir), sinks,
                                                        jobs.AVAILABLE_NOW))
    published = read_written(spark, sinks.topic_path(SENTIMENT_TOPIC), TOPIC_FOLDER_SCHEMA)
    return (rec.decode_values(published, SENTIMENT_EVENT_TEXT_SCHEMA, keep=())
            .select("user", "hashtag", "sentiment", "score", "text"))


def alert_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert as the alert stream published it."""
    sinks = _sinks(spark, "alert-detection")
    jobs.await_all(spark, jobs.start_alert_detection(_stream(spark, data_dir), sinks,
                                                     DEFAULT_RECIPIENT, jobs.AVAILABLE_NOW))
    published = read_written(spark, sinks.topic_path(ALERTS_TOPIC), TOPIC_FOLDER_SCHEMA)
    return rec.decode_values(published, ALERT_EVENT_SCHEMA, keep=())


def micro_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per sink and non-empty micro-batch by all three analyses."""
    sinks = _sinks(spark, "micro-batch-counts")
    jobs.await_all(spark, jobs.start_all(_stream(spark, data_dir), sinks, DEFAULT_RECIPIENT,
                                         jobs.AVAILABLE_NOW))
    return BatchCounter(sinks.table_path(jobs.COUNTS_TABLE)).read(spark)


def streaming_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three analyses and seven sinks over one post stream; batches and rows per sink."""
    return (micro_batch_counts(spark, data_dir)
            .groupBy("sink").agg(F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows")))


def _stop_after(queries: list[StreamingQuery], batches: int) -> None:
    """Stop each query once it has completed so many micro-batches."""
    for query in queries:
        while query.isActive and (query.lastProgress is None
                                  or query.lastProgress.batchId + 1 < batches):
            time.sleep(0.1)
        query.stop()
        if query.exception() is not None:
            raise query.exception()


def trend_stream_restart(spark: SparkSession, data_dir: str, stop_after: int = 1) -> DataFrame:
    """The trend stream, stopped after some micro-batches and restarted from its checkpoints.

    A micro-batch that was under way is given up and made again after the restart.  Up to the stop
    each file is a micro-batch; the restarted stream takes all that is left at once, so the number of
    micro-batches doesn't grow with the topic.
    """
    sinks, first = _sinks(spark, "trend-restart"), stream_topic(
        spark, tables.table_path(data_dir, "post_records"), max_files_per_trigger=1)
    _stop_after(jobs.start_trend_detection(first, sinks, {"processingTime": "0 seconds"}), stop_after)
    jobs.await_all(spark, jobs.start_trend_detection(_stream(spark, data_dir), sinks, jobs.AVAILABLE_NOW))
    return jobs.final_trends(spark, sinks.topic_path(TRENDS_TOPIC))


def trend_stream_watermark(spark: SparkSession, data_dir: str,
                           watermark: str = "1 minute") -> DataFrame:
    """Trend stream with a watermark: bounded state; posts later than it dropped."""
    sinks = _sinks(spark, "trend-watermark")
    jobs.await_all(spark, jobs.start_trend_detection(_stream(spark, data_dir), sinks,
                                                     jobs.AVAILABLE_NOW, watermark=watermark))
    return jobs.final_trends(spark, sinks.topic_path(TRENDS_TOPIC))


def serving_sink_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment rows written by the stream, after a micro-batch is written again.

    The second write of batch 0 stands in for a replay after a crash between
    the sink write and the checkpoint commit; it replaces the batch's rows.
    """
    sinks = _sinks(spark, "exactly-once")
    jobs.await_all(spark, jobs.start_sentiment_analysis(_stream(spark, data_dir), sinks,
                                                        jobs.AVAILABLE_NOW))
    path = sinks.table_path(jobs.SENTIMENT_TABLE)
    replay = read_written(spark, path, SENTIMENT_TABLE_SCHEMA).where("batch_id = 0").checkpoint()
    first = replay.select("run").first()
    if first:
        table_folder_sink(path, run=first.run)(replay.drop("run", "batch_id"), 0)
    return read_written(spark, path, SENTIMENT_TABLE_SCHEMA).drop("run")


def _kept_table(spark: SparkSession, name: str, updates: DataFrame, keys: list[str],
                order: list[str] | None = None, output_mode: str = "update") -> DataFrame:
    """A table with one row per key, after a stream has kept it up to date until its end."""
    sinks = _sinks(spark, name)
    options = {"order": order} if order else {}
    table = KeyedTable(spark, sinks.table_path(name), updates.schema, keys, **options)
    jobs.await_all(spark, [jobs.start_keyed_table(updates, table, name, sinks.checkpoint(name),
                                                  jobs.AVAILABLE_NOW, output_mode)])
    return table.read()


def trend_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend topic merged into a table keyed by (hashtag, window_start text)."""
    arrived = _stream(spark, data_dir, "trend_records").withColumnRenamed("timestamp", "arrival")
    events = rec.decode_values(arrived, TREND_EVENT_FULL_SCHEMA, keep=("arrival", "partition", "offset"))
    rows = _kept_table(spark, "trend_windows",
                       events.where("hashtag IS NOT NULL AND window_start IS NOT NULL"),
                       ["hashtag", "window_start"], ["arrival", "partition", "offset"], "append")
    return rows.select("hashtag", "window_start", "window_end", "post_count", "total_likes")


def hashtag_minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute hashtag counts kept up to date by a streaming aggregation."""
    counts = trend_ops.hashtag_minute_counts(prepare_posts(_stream(spark, data_dir)))
    return (_kept_table(spark, "hashtag_minutes", counts, ["hashtag", "minute_start"])
            .select("hashtag", "minute_start", "posts", "total_likes"))


def alert_burst_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with 3 or more alerts in a 10-minute window, maintained by a stream."""
    bursts = alert_ops.alert_burst_users(prepare_posts(_stream(spark, data_dir)))
    return (_kept_table(spark, "alert_bursts", bursts, ["user", "window_start"])
            .select("user", "window_start", "alerts"))


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, from parts of sessions that a stream keeps up to date.

    A late post changes its own part only, whatever sessions it joins or splits; the sessions are
    put together when they are read.
    """
    parts = activity.session_parts(prepare_posts(_stream(spark, data_dir)))
    return activity.sessions_of(_kept_table(spark, "session_parts", parts, ["user", "bucket"]))


def user_sessions_watermarked(spark: SparkSession, data_dir: str, delay: str = "6 hours") -> DataFrame:
    """Each user's closed sessions, as a stream with bounded state appended them."""
    sinks, name = _sinks(spark, "closed-sessions"), "user_sessions"
    sessions = jobs.closed_sessions(prepare_posts(_stream(spark, data_dir)), delay)
    jobs.await_all(spark, [jobs.start_query(sessions, name, sinks.table(name), sinks.checkpoint(name),
                                            jobs.AVAILABLE_NOW)])
    return read_written(spark, sinks.table_path(name), sessions.schema).select(*sessions.columns)


def post_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records without producers' retries, as a stream with lasting state stored them."""
    sinks, name = _sinks(spark, "distinct-posts"), "distinct_posts"
    first = jobs.first_arrivals(_stream(spark, data_dir)).withColumn("record", jobs.record_digest())
    fields = T.StructType([f for f in first.schema.fields if f.name in ("key", "value")])
    table = jobs.distinct_records_table(spark, sinks.table_path(name), fields)
    jobs.await_all(spark, [jobs.start_keyed_table(first, table, name, sinks.checkpoint(name),
                                                  jobs.AVAILABLE_NOW)])
    return table.read().select("partition", "offset", F.col("key").cast("string").alias("key"),
                               F.col("value").cast("string").alias("value"))


def raw_posts_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table of raw posts: each post once, traceable to the record that brought it."""
    sinks, name = _sinks(spark, "raw-posts"), "raw_posts"
    table = jobs.distinct_records_table(spark, sinks.table_path(name), jobs.RAW_POST_SCHEMA)
    jobs.await_all(spark, [jobs.start_keyed_table(jobs.stored_posts(_stream(spark, data_dir)), table,
                                                  name, sinks.checkpoint(name), jobs.AVAILABLE_NOW)])
    return table.read().select("partition", "offset", *jobs.RAW_POST_SCHEMA.names)


def overdue_alert_messages(spark: SparkSession, data_dir: str, limit: str = "15 minutes") -> DataFrame:
    """Alert messages that the mail service didn't deliver in time, as a stream reported them."""
    messages, receipts = (
        stream_files(spark, tables.table_path(data_dir, name), tables.serving(spark, data_dir, name).schema)
        for name in ("notification_outbox", "delivery_receipts"))
    sinks, name = _sinks(spark, "overdue-messages"), "overdue_messages"
    overdue = jobs.overdue_messages(messages, receipts, limit)
    jobs.await_all(spark, [jobs.start_query(overdue, name, sinks.table(name), sinks.checkpoint(name),
                                            jobs.AVAILABLE_NOW)])
    return read_written(spark, sinks.table_path(name), overdue.schema).select(*overdue.columns)
