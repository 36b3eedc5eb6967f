"""Trend jobs over the post topic, as bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import records as rec
from postpulse.operators import serving as serving_ops
from postpulse.operators import trends as trend_ops
from postpulse.plans import tables


def _trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.trending_windows(tables.posts(spark, data_dir))


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.hashtag_window_counts(tables.posts(spark, data_dir))


def trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with more than 5 posts: the final state of the trend stream."""
    return _trending(spark, data_dir)


def trend_changelog_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.trend_changelog(tables.posts(spark, data_dir))


def encode_trend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.encode_trend_events(_trending(spark, data_dir))


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_ops.trend_rows(_trending(spark, data_dir))


def first_trend_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.first_trend_per_hashtag(_trending(spark, data_dir))


def top_trends_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.top_trends_per_window(_trending(spark, data_dir))


def trending_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.trending_sentiment_mix(tables.posts(spark, data_dir))


def hashtag_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.hashtag_minute_counts(tables.posts(spark, data_dir))


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag trended, how long, and with how many posts, each counted once."""
    return trend_ops.trend_episodes(tables.posts(spark, data_dir))
