"""Per-user and per-hashtag activity summaries and user sessions.

Distinct counts are computed in two aggregation steps: first one row per
(group, distinct value), then the count per group.  Both steps aggregate
partially before their shuffle, so a user or hashtag holding a large share of
all posts is spread over many tasks in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import is_alert, lexicon_hits, sentiment_label
from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import (
    LABEL_NEGATIVE,
    LABEL_NEUTRAL,
    LABEL_POSITIVE,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
)

SESSION_GAP_SECONDS = 300


def _label() -> F.Column:
    pos = lexicon_hits("text", POSITIVE_WORDS)
    neg = lexicon_hits("text", NEGATIVE_WORDS)
    return F.when(F.col("text").isNotNull(), sentiment_label(pos, neg))


def user_activity_summary(posts: DataFrame) -> DataFrame:
    """Per user: posts, distinct hashtags, alerts, label mix, first and last post."""
    labelled = (posts.where(F.col("user").isNotNull())
                .select("user", "hashtag", "event_time",
                        is_alert("text", "sensitive").alias("alert"),
                        _label().alias("sentiment")))
    per_tag = labelled.groupBy("user", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("alert").alias("alerts"),
        F.count_if(F.col("sentiment") == LABEL_POSITIVE).alias("positivo"),
        F.count_if(F.col("sentiment") == LABEL_NEGATIVE).alias("negativo"),
        F.count_if(F.col("sentiment") == LABEL_NEUTRAL).alias("neutro"),
        F.min("event_time").alias("first_post"),
        F.max("event_time").alias("last_post"))
    return per_tag.groupBy("user").agg(
        F.sum("posts").alias("posts"),
        F.count("hashtag").alias("hashtags"),
        F.sum("alerts").alias("alerts"),
        F.sum("positivo").alias("positivo"),
        F.sum("negativo").alias("negativo"),
        F.sum("neutro").alias("neutro"),
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"))


def hourly_hashtag_summary(posts: DataFrame) -> DataFrame:
    """Per hashtag and UTC event hour: posts, distinct users, likes and alerts."""
    base = (posts.where(F.col("hashtag").isNotNull() & F.col("event_time").isNotNull())
            .select("hashtag", utc_hour("event_time").alias("hour_start"),
                    "user", "like_count", is_alert("text", "sensitive").alias("alert")))
    per_user = base.groupBy("hashtag", "hour_start", "user").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("like_count").cast("bigint").alias("likes"),
        F.count_if("alert").alias("alerts"))
    return per_user.groupBy("hashtag", "hour_start").agg(
        F.sum("posts").alias("posts"),
        F.count("user").alias("users"),
        F.sum("likes").alias("total_likes"),
        F.sum("alerts").alias("alerts"))


def hashtag_likes_stats(posts: DataFrame) -> DataFrame:
    """Per hashtag: posts, posts with readable likes, total, largest and mean likes."""
    return (posts.where(F.col("hashtag").isNotNull())
            .groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count("like_count").alias("liked_posts"),
                 F.sum("like_count").cast("bigint").alias("total_likes"),
                 F.max("like_count").alias("max_likes"),
                 F.avg("like_count").alias("avg_likes")))


def session_parts(posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user and gap-sized time bucket: user, bucket, posts, first_post, last_post.

    Posts in one bucket are less than a gap apart, so they always share a session.
    """
    return (posts.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("user", F.floor(F.unix_seconds("event_time") / gap_seconds).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.min("event_time").alias("first_post"),
                 F.max("event_time").alias("last_post")))


def sessions_of(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions joined from their parts: user, session_start, session_end, posts.

    The ordered pass that finds session breaks sees at most one row per bucket of a user's time
    span, however many posts the user made.  ``session_end`` is the last post plus the gap.
    """
    by_time = Window.partitionBy("user").orderBy("bucket")
    silence = F.unix_seconds("first_post") - F.unix_seconds(F.lag("last_post").over(by_time))
    breaks = parts.withColumn("new_session", F.coalesce(silence >= gap_seconds, F.lit(True)).cast("int"))
    sessions = breaks.withColumn(
        "session", F.sum("new_session").over(
            by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (sessions.groupBy("user", "session")
            .agg(F.min("first_post").alias("session_start"),
                 F.max("last_post").alias("last_post"),
                 F.sum("posts").alias("posts"))
            .select("user", "session_start",
                    (F.col("last_post") + F.expr(f"INTERVAL {gap_seconds} SECONDS"))
                    .alias("session_end"),
                    "posts"))


def user_sessions(posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions: a user's posts separated by at least ``gap_seconds``."""
    return sessions_of(session_parts(posts, gap_seconds), gap_seconds)
