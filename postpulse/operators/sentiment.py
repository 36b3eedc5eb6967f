"""Word-list sentiment of posts, and reports over sentiment events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import lexicon_hits, sentiment_label, sentiment_score
from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    SENTIMENT_LABELS,
)


def with_lexicon_hits(posts: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                      negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Adds ``pos`` and ``neg``: distinct tokens found in each word list."""
    return (posts.withColumn("pos", lexicon_hits("text", positive))
            .withColumn("neg", lexicon_hits("text", negative)))


def with_sentiment(posts: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                   negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Adds ``sentiment`` and ``score`` to posts with text (others are dropped).

    The hit counts are computed once and both columns derive from them.
    """
    hits = with_lexicon_hits(posts.where(F.col("text").isNotNull()), positive, negative)
    return (hits.withColumn("sentiment", sentiment_label("pos", "neg"))
            .withColumn("score", sentiment_score("pos", "neg"))
            .drop("pos", "neg"))


def classify_posts(posts: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                   negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Sentiment events: user, hashtag, sentiment, score, text for posts with text."""
    return with_sentiment(posts, positive, negative).select(
        "user", "hashtag", "sentiment", "score", "text")


def sentiment_counts(events: DataFrame) -> DataFrame:
    """Events per (hashtag, sentiment); nulls and unknown labels are own groups."""
    return events.groupBy("hashtag", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def sentiment_by_hashtag(events: DataFrame,
                         labels: Sequence[str] = SENTIMENT_LABELS) -> DataFrame:
    """Pivot of events per hashtag onto the labels, missing counts as 0.

    Conditional counts in one aggregation need a single shuffle, where a
    count-then-pivot needs two.  A hashtag whose events carry only unknown
    labels still gets a row of zeros.
    """
    return events.groupBy("hashtag").agg(
        *[F.count_if(F.col("sentiment") == F.lit(label)).alias(label) for label in labels])


def sentiment_distribution(events: DataFrame) -> DataFrame:
    """Events per label over all history."""
    return events.groupBy("sentiment").agg(F.count(F.lit(1)).alias("total"))


def sentiment_label_audit(events: DataFrame) -> DataFrame:
    """Events whose stored label differs from the rule applied to their text."""
    stored = events.withColumnRenamed("sentiment", "stored")
    computed = with_sentiment(stored).withColumnRenamed("sentiment", "computed")
    return (computed
            .where(~F.col("stored").eqNullSafe(F.col("computed")))
            .select("partition", "offset", "stored", "computed"))


def hashtag_sentiment_hourly(posts: DataFrame) -> DataFrame:
    """Per hashtag and UTC event hour, posts labelled positive, negative, neutral."""
    scored = with_sentiment(posts.where(F.col("hashtag").isNotNull()
                                        & F.col("event_time").isNotNull()))
    return (scored.groupBy("hashtag", utc_hour("event_time").alias("hour_start"))
            .agg(*[F.count_if(F.col("sentiment") == F.lit(label)).alias(label)
                   for label in SENTIMENT_LABELS]))
