"""Post preparation and validation: event time, likes, required fields,
quarantine of unusable records, retry removal and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import epoch_millis_to_time, parse_int32
from postpulse.functions.parsing import utc_hour
from postpulse.operators.records import decode_posts
from postpulse.schemas import POST_FIELDS

# Reasons a record is set aside, checked in this order.
REASON_UNREADABLE = "unreadable"
REASON_NO_TEXT = "no_text"
REASON_NO_HASHTAG = "no_hashtag"
REASON_BAD_TIME = "bad_time"


def with_event_time(posts: DataFrame, source: str = "timestamp",
                    name: str = "event_time") -> DataFrame:
    """Adds the event time parsed from epoch-millisecond text (null if unreadable)."""
    return posts.withColumn(name, epoch_millis_to_time(source))


def with_like_count(posts: DataFrame, source: str = "likes",
                    name: str = "like_count") -> DataFrame:
    """Adds likes parsed as a 32-bit integer (null if unreadable)."""
    return posts.withColumn(name, parse_int32(source))


def prepare_posts(records: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Decoded posts with arrival time, event time and parsed likes.

    The record's ``timestamp`` column (log append time) becomes ``arrival`` so it
    does not clash with the post's own ``timestamp`` field.
    """
    renamed = records.withColumnRenamed("timestamp", "arrival") if "timestamp" in keep \
        else records
    keep = tuple("arrival" if k == "timestamp" else k for k in keep)
    posts = decode_posts(renamed, keep=keep)
    return with_like_count(with_event_time(posts))


def drop_incomplete_posts(posts: DataFrame, field: str = "hashtag") -> DataFrame:
    """Keeps posts whose required field is not null; empty strings pass.

    Trend work requires ``hashtag``; sentiment and alert work require ``text``.
    """
    if field not in ("hashtag", "text"):
        raise ValueError("field must be 'hashtag' or 'text'")
    return posts.where(F.col(field).isNotNull())


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits raw post records into (clean records, quarantined records).

    Quarantined rows keep partition, offset, key and value as text plus the
    reason; clean rows keep the raw record columns.
    """
    parsed = F.from_json(F.col("value").cast("string"),
                         "user string, text string, hashtag string, likes string, "
                         "timestamp string, sensitive string")
    # A generator keeps the parse from being repeated for each field.
    renamed = records.select("*", F.inline(F.array(parsed)).alias(
        *[f"post_{f}" for f in POST_FIELDS]))
    checked = renamed.select(
        "*", epoch_millis_to_time("post_timestamp").alias("_event_time"))
    unreadable = F.lit(True)
    for f in POST_FIELDS:
        unreadable = unreadable & F.col(f"post_{f}").isNull()
    reason = (F.when(unreadable, F.lit(REASON_UNREADABLE))
              .when(F.col("post_text").isNull(), F.lit(REASON_NO_TEXT))
              .when(F.col("post_hashtag").isNull(), F.lit(REASON_NO_HASHTAG))
              .when(F.col("_event_time").isNull(), F.lit(REASON_BAD_TIME)))
    checked = checked.withColumn("reason", reason)
    clean = checked.where(F.col("reason").isNull()).select(*records.columns)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "reason")
    return clean, bad


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined records per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def late_posts_report(posts: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per event hour: posts, posts that arrived late, and the longest delay.

    Delay is arrival minus event time in seconds with fractions; negative delays
    are kept as they are.
    """
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (posts.where(F.col("event_time").isNotNull())
            .select(utc_hour("event_time").alias("hour_start"),
                    delay.alias("delay"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("delay") > late_after_seconds).alias("late_posts"),
                 F.max("delay").alias("max_delay_seconds")))


_ASCII_EDGE_WS = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+\\z"


def hashtag_case_variants(posts: DataFrame) -> DataFrame:
    """Hashtags written in several ways that differ only in case or edge blanks.

    The first aggregation collapses the records to one row per raw spelling, so
    the second only ever holds distinct spellings, however hot a tag is.
    """
    normalized = F.regexp_replace(F.lower("hashtag"), _ASCII_EDGE_WS, "")
    per_spelling = (posts.where(F.col("hashtag").isNotNull())
                    .groupBy(normalized.alias("normalized"), "hashtag")
                    .agg(F.count(F.lit(1)).alias("posts")))
    return (per_spelling.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("hashtag")).alias("spellings"),
                 F.sum("posts").alias("posts"))
            .where(F.col("n_spellings") >= 2)
            .select("normalized", "spellings", "posts"))


def first_arrivals(records: DataFrame) -> DataFrame:
    """Removes producer retries: keeps the first arrival of each (key, value).

    Arrival order is (timestamp, partition, offset).  ``min`` over that struct is
    computed partially before the shuffle, so a heavily repeated pair costs one
    row per map task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (records.groupBy("key", "value").agg(first)
            .select(F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"),
                    F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))
