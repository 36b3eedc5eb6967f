"""Sources: topic records (bounded or streaming) and serving tables.

Topics are read from Kafka when the connector is on the classpath, or from
folders of Parquet files holding the same record columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestamp_type``).
"""
from postpulse.sources.topics import (
    read_topic,
    read_topic_kafka,
    stream_files,
    stream_topic,
    stream_topic_kafka,
)

__all__ = [
     "read_topic", "read_topic_kafka", "stream_files",
    "stream_topic", "stream_topic_kafka",
]
