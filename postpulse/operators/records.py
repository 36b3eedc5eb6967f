"""Decoding and encoding of topic records.

Decoding follows Spark's permissive JSON reading: field names match exactly,
unknown fields are ignored, missing fields and JSON nulls read as null, a JSON
number or boolean read into a text field becomes its text, and a value that is
null, empty, malformed or not an object gives a row of nulls.  A field that
cannot be converted (a quoted number in a numeric field) is null on its own;
the other fields of the record are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.schemas import (
    ALERT_EVENT_FIELDS,
    ALERT_EVENT_SCHEMA,
    POST_FIELDS,
    POST_SCHEMA,
    SENTIMENT_EVENT_SCHEMA,
    TREND_EVENT_SCHEMA,
)

COORDINATES = ("partition", "offset")

# Window bounds on the wire: ISO-8601, UTC, milliseconds, e.g. 2026-05-04T10:00:10.000Z.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def decode_values(records: DataFrame, schema: T.StructType,
                  keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Parse the JSON ``value`` of each record into the fields of ``schema``.

    ``keep`` names record columns carried through unchanged.
    """
    parsed = F.from_json(F.col("value").cast("string"), schema)
    # The parse runs inside a generator (inline of a one-element array), which
    # yields exactly one row per record, null or malformed values included.
    # A plain projection would let the optimizer push later filters on the
    # decoded fields below it, re-parsing the JSON once per field they use.
    return records.select(*keep, F.inline(F.array(parsed)))


def decode_posts(records: DataFrame, fields: Sequence[str] = POST_FIELDS,
                 keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Posts as six text fields: user, text, hashtag, likes, timestamp, sensitive.

    ``fields`` narrows the parse to the fields a job needs.
    """
    schema = T.StructType([f for f in POST_SCHEMA.fields if f.name in set(fields)])
    return decode_values(records, schema, keep)


def decode_trend_events(records: DataFrame, schema: T.StructType = TREND_EVENT_SCHEMA,
                        keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Trend changelog records: hashtag, post_count, total_likes, window_start text."""
    return decode_values(records, schema, keep)


def decode_sentiment_events(records: DataFrame,
                            schema: T.StructType = SENTIMENT_EVENT_SCHEMA,
                            keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Sentiment event records: user, hashtag, sentiment, score."""
    return decode_values(records, schema, keep)


def decode_alert_events(records: DataFrame, keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Alert records: user, text and the original timestamp text."""
    return decode_values(records, ALERT_EVENT_SCHEMA, keep)


def topic_history(records: DataFrame) -> DataFrame:
    """Every record with its coordinates, arrival time, and key and value as text."""
    return records.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def _json_object(columns: Sequence[Column | str], options: dict | None = None) -> Column:
    # to_json leaves null members out, which is how the producers write.
    return F.to_json(F.struct(*columns), options or {})


def encode_posts(posts: DataFrame, keep: Sequence[str] = COORDINATES) -> DataFrame:
    """Posts as topic records keyed by user, every field a JSON string.

    Records whose fields are all null carry nothing and are skipped.
    """
    any_field = F.lit(False)
    for f in POST_FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    return (posts.where(any_field)
            .select(*keep, F.col("user").alias("key"),
                    _json_object([F.col(f).cast("string").alias(f) for f in POST_FIELDS])
                    .alias("value")))


def encode_trend_events(trends: DataFrame) -> DataFrame:
    """Trend changelog records keyed by hashtag, window bounds as UTC ISO-8601."""
    value = _json_object(
        ["hashtag", "post_count", "total_likes", "window_start", "window_end"],
        {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC"})
    return trends.select(F.col("hashtag").alias("key"), value.alias("value"))


def encode_sentiment_events(scored: DataFrame) -> DataFrame:
    """Sentiment event records keyed by user."""
    value = _json_object(["user", "hashtag", "sentiment", "score", "text"])
    return scored.select(F.col("user").alias("key"), value.alias("value"))


def encode_alert_events(alerts: DataFrame) -> DataFrame:
    """Alert records keyed by user, with the original millisecond timestamp text."""
    value = _json_object(list(ALERT_EVENT_FIELDS))
    return alerts.select(F.col("user").alias("key"), value.alias("value"))
