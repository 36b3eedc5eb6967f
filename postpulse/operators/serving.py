"""Serving tables: shaping rows for them, dashboard panels, and clean-up jobs.

Panel queries take ``now`` as a parameter; rows qualify when their time is at
or after ``now - lookback``, with no upper bound.  Filters on the time column
reach the Parquet scan, and sort-plus-limit panels plan as top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import parse_window_start

CONFIDENCE = 0.8
LOOKBACK = dt.timedelta(hours=1)


def _ts(value: dt.datetime | Column | None) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def _since(now: dt.datetime, lookback: dt.timedelta) -> Column:
    return F.lit(now - lookback).cast("timestamp")


def trend_rows(trends: DataFrame) -> DataFrame:
    """Trending windows for the serving table: flat bounds, likes dropped."""
    return trends.select("hashtag", F.col("post_count").alias("total_posts"),
                         "window_start", "window_end")


def sentiment_rows(scored: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Labelled posts for the serving table with confidence 0.8 and the write time."""
    return scored.select("text", "sentiment", F.lit(CONFIDENCE).alias("confidence"),
                         _ts(now).alias("timestamp"))


def recent_top_trends(trend_table: DataFrame, now: dt.datetime,
                      lookback: dt.timedelta = LOOKBACK, k: int = 10) -> DataFrame:
    """The ``k`` largest trend rows whose window started in the lookback.

    Rows are not grouped.  Null totals rank first, as the serving database
    sorts them; ties break on the hashtag.
    """
    return (trend_table.where(F.col("window_start") >= _since(now, lookback))
            .select(F.col("hashtag").alias("metric"), F.col("total_posts").alias("value"))
            .orderBy(F.desc_nulls_first("value"), F.asc_nulls_last("metric"))
            .limit(k))


def recent_sentiment_distribution(sentiment_table: DataFrame, now: dt.datetime,
                                  lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Rows per label written in the lookback, largest first."""
    return (sentiment_table.where(F.col("timestamp") >= _since(now, lookback))
            .groupBy(F.col("sentiment").alias("metric"))
            .agg(F.count(F.lit(1)).alias("value"))
            .orderBy(F.desc("value"), F.asc_nulls_first("metric")))


def recent_trend_volume(trend_table: DataFrame, now: dt.datetime,
                        lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Every trend row of the lookback as a time point, not summed."""
    return (trend_table.where(F.col("window_start") >= _since(now, lookback))
            .select(F.col("window_start").alias("time"), "total_posts")
            .orderBy("time", "total_posts"))


def recent_alerts(alert_table: DataFrame, now: dt.datetime,
                  lookback: dt.timedelta = LOOKBACK, k: int = 20) -> DataFrame:
    """The ``k`` newest alert rows written in the lookback."""
    return (alert_table.where(F.col("timestamp") >= _since(now, lookback))
            .select("username", "text", "alert_reason", "timestamp")
            .orderBy(F.desc("timestamp"), F.asc_nulls_last("username"),
                     F.asc_nulls_last("text"), F.asc_nulls_last("alert_reason"))
            .limit(k))


def trend_volume(trend_table: DataFrame) -> DataFrame:
    """Every stored trend row as a time point with its post total."""
    return (trend_table.select(F.col("window_start").alias("time"),
                               F.col("total_posts").alias("post_count"))
            .orderBy(F.asc_nulls_last("time"), F.asc_nulls_last("post_count")))


def latest_alerts(alert_table: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest stored alerts; a null time ranks first, as in the database."""
    return (alert_table.select(F.col("username").alias("user"), "text", "timestamp")
            .orderBy(F.desc_nulls_first("timestamp"), F.asc_nulls_last("user"),
                     F.asc_nulls_last("text"))
            .limit(k))


def latest_trend_rows(trend_table: DataFrame) -> DataFrame:
    """One row per (hashtag, window_start): its latest running total.

    Keeps the row with the largest total_posts, then the latest created_at,
    then the largest id (nulls lowest), via a partial ``max`` over a struct.
    """
    best = F.max(F.struct("total_posts", "created_at", "id", "window_end")).alias("_best")
    return (trend_table.where(F.col("hashtag").isNotNull() & F.col("window_start").isNotNull())
            .groupBy("hashtag", "window_start").agg(best)
            .select(F.col("_best.id").alias("id"), "hashtag",
                    F.col("_best.total_posts").alias("total_posts"), "window_start",
                    F.col("_best.window_end").alias("window_end"),
                    F.col("_best.created_at").alias("created_at")))


def dedup_serving_rows(table: DataFrame, columns: list[str]) -> DataFrame:
    """Removes rows that replayed write batches appended again.

    Rows are copies when all ``columns`` are equal (null equals null); the copy
    with the smallest id is kept.  ``min`` is computed partially before the
    shuffle.
    """
    return (table.groupBy(*columns).agg(F.min("id").alias("id"))
            .select("id", *columns))


def trend_topic_table_reconcile(trend_events: DataFrame, trend_table: DataFrame) -> DataFrame:
    """Hashtag windows whose latest post count differs between topic and table.

    Both sides are reduced to one row per (hashtag, window_start) before a full
    outer join on those keys; the join reuses the aggregation's partitioning.
    """
    topic = (trend_events
             .select("hashtag", parse_window_start("window_start").alias("window_start"),
                     "post_count")
             .where(F.col("hashtag").isNotNull() & F.col("window_start").isNotNull()
                    & F.col("post_count").isNotNull())
             .groupBy("hashtag", "window_start")
             .agg(F.max("post_count").alias("topic_posts")))
    table = (trend_table
             .where(F.col("hashtag").isNotNull() & F.col("window_start").isNotNull()
                    & F.col("total_posts").isNotNull())
             .groupBy("hashtag", "window_start")
             .agg(F.max("total_posts").cast("bigint").alias("table_posts")))
    joined = topic.join(table, ["hashtag", "window_start"], "full_outer")
    return (joined.where(~F.col("topic_posts").eqNullSafe(F.col("table_posts")))
            .select("hashtag", "window_start", "topic_posts", "table_posts"))
