"""Monitoring jobs: topic health, alert delivery, surges, model drift, and the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.functions import lexicon_hits, sentiment_label
from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from postpulse.operators import learning, monitoring
from postpulse.operators import posts as post_ops
from postpulse.operators import records as rec
from postpulse.operators import trends as trend_ops
from postpulse.plans import tables
from postpulse.schemas import POST_SCHEMA, SENTIMENT_EVENT_TEXT_SCHEMA


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, empty values, retries and silences in each partition of all topics."""
    return monitoring.topic_health([tables.topic(spark, data_dir, name)
                                    for name in tables.TOPIC_TABLES])


def alert_outbox_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox messages with their receipts, to find alerts that were never delivered."""
    return monitoring.delivery_status(tables.serving(spark, data_dir, "notification_outbox"),
                                      tables.serving(spark, data_dir, "delivery_receipts"))


def hashtag_hourly_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy hours of each hashtag compared with its own preceding day."""
    return monitoring.hashtag_surges(tables.posts(spark, data_dir))


def alert_user_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the user of every alert posted in the 24 hours before it, without retries."""
    kept = post_ops.first_arrivals(tables.topic(spark, data_dir, "post_records"))
    return monitoring.alert_user_context(post_ops.with_event_time(rec.decode_posts(kept)))


def trending_windows_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending windows of the market topic, split by the language of their posts."""
    posts = rec.decode_values(tables.topic(spark, data_dir, "market_post_records"),
                              StructType([*POST_SCHEMA.fields, StructField("lang", StringType())]))
    return trend_ops.trending_by_language(post_ops.with_like_count(post_ops.with_event_time(posts)))


def sentiment_model_vs_rule_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour, how often a learned classifier disagrees with the word-list label.

    The classifier learns from stored sentiment events only.  Without any to learn from,
    disagreements are null.
    """
    events = rec.decode_values(tables.topic(spark, data_dir, "sentiment_records"),
                               SENTIMENT_EVENT_TEXT_SCHEMA, keep=())
    events = events.where(F.col("text").isNotNull()
                          & F.col("sentiment").isin(*learning.SENTIMENT_LABELS))
    posts = tables.posts(spark, data_dir).where("text IS NOT NULL AND event_time IS NOT NULL")
    if events.isEmpty():
        labelled = posts.withColumn("differs", F.lit(None).cast("boolean"))
    else:
        model = learning.train_sentiment_classifier(events)
        rule = sentiment_label(lexicon_hits("text", POSITIVE_WORDS),
                               lexicon_hits("text", NEGATIVE_WORDS))
        labelled = (learning.predict_sentiment(model, posts, keep=("event_time",))
                    .withColumn("differs", F.col("predicted") != rule))
    return (labelled.groupBy(utc_hour("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum(F.col("differs").cast("bigint")).alias("disagreements"))
            .withColumn("disagreement_rate", F.col("disagreements") / F.col("posts")))
