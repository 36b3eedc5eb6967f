"""Loading the service's tables from a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.posts import prepare_posts
from postpulse.sources import read_serving_table, read_topic

TOPIC_TABLES = ("post_records", "trend_records", "sentiment_records", "alert_records")
SERVING_TABLES = ("trending_hashtags", "sentiment_analysis", "alert_events")

# Clock for the dashboard panels and serving-row shapes when none is given:
# the end of the two-day period the service tables cover.
DEFAULT_NOW = dt.datetime(2026, 5, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, name))


def serving(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_serving_table(spark, table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts with arrival, event time and parsed likes."""
    return prepare_posts(topic(spark, data_dir, "post_records"))
