"""Record schemas.

Topic values are JSON objects.  Readers declare the fields they use and never
infer a schema; unknown fields are ignored and missing ones read as null.
"""

from pyspark.sql import types as T

# The six post fields, all carried as text on the wire, in wire order.
POST_FIELDS = ["user", "text", "hashtag", "likes", "timestamp", "sensitive"]
POST_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS])

# Trend changelog as the batch report reads it: window_end is not read and
# window_start stays text.
TREND_EVENT_SCHEMA = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("total_likes", T.LongType()),
    T.StructField("window_start", T.StringType()),
])

# Trend changelog with both window bounds as text (used by the keyed upsert).
TREND_EVENT_FULL_SCHEMA = T.StructType(
    TREND_EVENT_SCHEMA.fields + [T.StructField("window_end", T.StringType())])

# Sentiment events as the batch report reads them (text is not read).
SENTIMENT_EVENT_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

# Sentiment events with their text, for audits and model training.
SENTIMENT_EVENT_TEXT_SCHEMA = T.StructType(
    SENTIMENT_EVENT_SCHEMA.fields + [T.StructField("text", T.StringType())])

# Alert events: the original millisecond timestamp stays text.
ALERT_EVENT_FIELDS = ["user", "text", "timestamp"]
ALERT_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ALERT_EVENT_FIELDS])

# Columns of a topic record as a log reader delivers them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# The three analyses publish to these topics.
POSTS_TOPIC = "raw-posts"
TRENDS_TOPIC = "trending-hashtags"
SENTIMENT_TOPIC = "sentiment-events"
ALERTS_TOPIC = "alert-events"
