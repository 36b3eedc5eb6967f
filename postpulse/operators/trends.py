"""Trend detection: hashtag counts in sliding event-time windows.

Windows are epoch-aligned and half-open: a 30 s window starting every 10 s
holds each post three times.  Spark expands each row into its windows and
aggregates partially before the shuffle, so a hot hashtag costs one partial row
per (window, hashtag) per map task, not one per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import lexicon_hits, sentiment_label
from postpulse.functions.text import (
    LABEL_NEGATIVE,
    LABEL_NEUTRAL,
    LABEL_POSITIVE,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
)

WINDOW_SIZE = "30 seconds"
WINDOW_SLIDE = "10 seconds"
TREND_THRESHOLD = 5
BATCH_INTERVAL_SECONDS = 10

TREND_COLUMNS = ["hashtag", "window_start", "window_end", "post_count", "total_likes"]


def _windowed(posts: DataFrame, size: str, slide: str) -> DataFrame:
    return (posts.where(F.col("hashtag").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("window", F.window("event_time", size, slide)))


def hashtag_window_counts(posts: DataFrame, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE) -> DataFrame:
    """Posts and summed likes per (window, hashtag), with no threshold.

    Needs ``hashtag``, ``event_time`` and ``like_count``.  ``total_likes`` is the
    64-bit sum of parsed likes, null when none parse.  Works on streams too.
    """
    return (_windowed(posts, size, slide)
            .groupBy("window", "hashtag")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.sum("like_count").cast("bigint").alias("total_likes"))
            .select("hashtag", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "post_count", "total_likes"))


def trending(window_counts: DataFrame, threshold: int = TREND_THRESHOLD) -> DataFrame:
    """Window groups with strictly more than ``threshold`` posts."""
    return window_counts.where(F.col("post_count") > threshold)


def trending_windows(posts: DataFrame, threshold: int = TREND_THRESHOLD,
                     size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Final trending windows: window counts above the threshold."""
    return trending(hashtag_window_counts(posts, size, slide), threshold)


def trend_changelog(posts: DataFrame, threshold: int = TREND_THRESHOLD,
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                    batch_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """The changelog an update-mode stream emits, computed as a batch.

    A record's micro-batch is the ``batch_seconds`` interval of its arrival
    time.  For every (window, hashtag) and every micro-batch that touched it,
    emit the running totals over that and all earlier micro-batches when the
    running count exceeds the threshold.  Posts are first reduced to one row
    per (window, hashtag, micro-batch), so the running-sum window function only
    sees a handful of rows per group.
    """
    batch_start = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col("arrival")) / batch_seconds) * batch_seconds)
    per_batch = (_windowed(posts, size, slide)
                 .withColumn("batch_start", batch_start)
                 .groupBy("window", "hashtag", "batch_start")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum("like_count").cast("bigint").alias("likes")))
    running = (Window.partitionBy("hashtag", "window")
               .orderBy("batch_start")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_batch
            .select("batch_start", "hashtag",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.sum("n").over(running).alias("post_count"),
                    F.sum("likes").over(running).alias("total_likes"))
            .where(F.col("post_count") > threshold))


def first_trend_per_hashtag(trends: DataFrame) -> DataFrame:
    """When each hashtag first trended, in how many windows, and its peak count."""
    return (trends.groupBy("hashtag")
            .agg(F.min("window_start").alias("first_window_start"),
                 F.count(F.lit(1)).alias("trending_windows"),
                 F.max("post_count").alias("peak_posts")))


def top_trends_per_window(trends: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` trending hashtags with most posts in every window.

    Ties break on hashtag in code-point order.  A window partition holds only
    that window's trending hashtags, which the threshold keeps small.
    """
    order = Window.partitionBy("window_start").orderBy(F.desc("post_count"),
                                                       F.asc("hashtag"))
    return (trends.select("window_start", "hashtag", "post_count",
                          F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("window_start", "rank", "hashtag", "post_count"))


def trending_sentiment_mix(posts: DataFrame, threshold: int = TREND_THRESHOLD,
                           size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Label mix of the posts of every trending window, in one aggregation.

    Posts without text count in ``no_text``; the four counts add up to the
    window's post count.
    """
    pos = lexicon_hits("text", POSITIVE_WORDS)
    neg = lexicon_hits("text", NEGATIVE_WORDS)
    # Labelled before the windows, which triple the posts.
    labelled = _windowed(posts.withColumn(
        "sentiment", F.when(F.col("text").isNotNull(), sentiment_label(pos, neg))), size, slide)
    return (labelled.groupBy("window", "hashtag")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("sentiment") == LABEL_POSITIVE).alias("positivo"),
                 F.count_if(F.col("sentiment") == LABEL_NEGATIVE).alias("negativo"),
                 F.count_if(F.col("sentiment") == LABEL_NEUTRAL).alias("neutro"),
                 F.count_if(F.col("sentiment").isNull()).alias("no_text"))
            .where(F.col("posts") > threshold)
            .select("hashtag", F.col("window.start").alias("window_start"), "posts",
                    "positivo", "negativo", "neutro", "no_text"))


def trending_by_language(posts: DataFrame, threshold: int = TREND_THRESHOLD,
                         size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Trending windows with one row per language of their posts.

    A window trends by its posts of all languages together; posts without a language are a
    group of their own.
    """
    whole = Window.partitionBy("window", "hashtag")  # one row per language
    return (_windowed(posts, size, slide).groupBy("window", "hashtag", "lang")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.sum("like_count").cast("bigint").alias("total_likes"))
            .withColumn("window_posts", F.sum("post_count").over(whole))
            .where(F.col("window_posts") > threshold)
            .select("hashtag", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "lang", "post_count",
                    "total_likes", "window_posts"))


def hashtag_minute_counts(posts: DataFrame) -> DataFrame:
    """Posts and summed likes per hashtag per UTC minute of event time."""
    return (posts.where(F.col("hashtag").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("hashtag", F.window("event_time", "1 minute").alias("minute"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum("like_count").cast("bigint").alias("total_likes"))
            .select("hashtag", F.col("minute.start").alias("minute_start"), "posts",
                    "total_likes"))


def trend_episodes(posts: DataFrame, threshold: int = TREND_THRESHOLD) -> DataFrame:
    """Overlapping or touching trending windows of each hashtag, joined into episodes.

    Posts, users and likes of an episode count once, although each post is in several windows.  Posts
    are reduced to one row per user and 10-second slot, and meet their episode through the slot, so a
    hot hashtag is spread over its slots.  The ordered pass sees one row per trending window.
    """
    slide = F.expr(f"INTERVAL {WINDOW_SLIDE}")
    before = Window.partitionBy("hashtag").orderBy("window_start")
    previous_end = F.lag("window_end").over(before)
    opens = F.when(previous_end.isNull() | (previous_end < F.col("window_start")), F.col("window_start"))
    windows = (trending_windows(posts, threshold).withColumn("opens", opens)
               .withColumn("episode_start", F.last("opens", ignorenulls=True).over(before)))
    episodes = windows.groupBy("hashtag", "episode_start").agg(
        F.max("window_end").alias("episode_end"), F.count(F.lit(1)).alias("windows"),
        F.max("post_count").alias("peak_posts"))
    slots = episodes.select("*", F.explode(F.sequence(
        "episode_start", F.col("episode_end") - slide, slide)).alias("slot"))
    per_user = (_windowed(posts, WINDOW_SLIDE, WINDOW_SLIDE)
                .groupBy("hashtag", F.col("window.start").alias("slot"), "user")
                .agg(F.count(F.lit(1)).alias("posts"), F.sum("like_count").alias("total_likes")))
    keys = ["hashtag", "episode_start", "episode_end", "windows", "peak_posts"]
    totals = F.sum("posts").alias("posts"), F.sum("total_likes").alias("total_likes")
    return (per_user.join(slots, ["hashtag", "slot"])
            .groupBy(*keys, "user").agg(*totals)
            .groupBy(*keys).agg(*totals, F.count("user").alias("users"))
            .select(*keys, "posts", "users", "total_likes"))
