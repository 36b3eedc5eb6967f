"""Dashboard panels and clean-up jobs over the serving tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import records as rec
from postpulse.operators import serving as serving_ops
from postpulse.plans import tables
from postpulse.schemas import TREND_EVENT_SCHEMA

SENTIMENT_ROW_COLUMNS = ["text", "sentiment", "confidence", "timestamp"]
ALERT_ROW_COLUMNS = ["username", "text", "alert_reason", "timestamp"]


def dashboard_top_trends(spark: SparkSession, data_dir: str,
                         now: dt.datetime = tables.DEFAULT_NOW) -> DataFrame:
    return serving_ops.recent_top_trends(
        tables.serving(spark, data_dir, "trending_hashtags"), now)


def dashboard_sentiment_distribution(spark: SparkSession, data_dir: str,
                                     now: dt.datetime = tables.DEFAULT_NOW) -> DataFrame:
    return serving_ops.recent_sentiment_distribution(
        tables.serving(spark, data_dir, "sentiment_analysis"), now)


def dashboard_trend_volume(spark: SparkSession, data_dir: str,
                           now: dt.datetime = tables.DEFAULT_NOW) -> DataFrame:
    return serving_ops.recent_trend_volume(
        tables.serving(spark, data_dir, "trending_hashtags"), now)


def dashboard_recent_alerts(spark: SparkSession, data_dir: str,
                            now: dt.datetime = tables.DEFAULT_NOW) -> DataFrame:
    return serving_ops.recent_alerts(tables.serving(spark, data_dir, "alert_events"), now)


def trend_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.trend_volume(tables.serving(spark, data_dir, "trending_hashtags"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.latest_alerts(tables.serving(spark, data_dir, "alert_events"))


def trending_hashtags_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.latest_trend_rows(tables.serving(spark, data_dir, "trending_hashtags"))


def sentiment_serving_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.dedup_serving_rows(
        tables.serving(spark, data_dir, "sentiment_analysis"), SENTIMENT_ROW_COLUMNS)


def alert_serving_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.dedup_serving_rows(
        tables.serving(spark, data_dir, "alert_events"), ALERT_ROW_COLUMNS)


def trend_topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    events = rec.decode_trend_events(tables.topic(spark, data_dir, "trend_records"),
                                     TREND_EVENT_SCHEMA, keep=())
    return serving_ops.trend_topic_table_reconcile(
        events, tables.serving(spark, data_dir, "trending_hashtags"))
