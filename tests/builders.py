"""Builders of small topic-record tables for tests.

All posts, users and texts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.schemas import TOPIC_RECORD_SCHEMA
from postpulse.sources import stream_topic

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def post_value(user="u1", text="hola", hashtag="#h", likes="1", seconds=0.0,
               sensitive="false", **extra) -> str:
    millis = int((BASE - EPOCH).total_seconds() * 1000 + seconds * 1000)
    body = {"user": user, "text": text, "hashtag": hashtag, "likes": likes,
            "timestamp": str(millis), "sensitive": sensitive}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not None}, ensure_ascii=False)


def records(spark, values, keys=None, arrivals=None, partition=0, topic="raw-posts"):
    """A topic-record DataFrame from JSON value texts (None stays null)."""
    rows = []
    for i, v in enumerate(values):
        key = None if keys is None else keys[i]
        arrival = BASE + dt.timedelta(seconds=(arrivals[i] if arrivals else i))
        rows.append((None if key is None else key.encode(),
                     None if v is None else v.encode(), topic, partition, i, arrival, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def by_arrival(topic, parts):
    """A topic's records in so many parts, each later than the one before."""
    order = Window.orderBy("timestamp", "partition", "offset")
    numbered = topic.withColumn("part", F.ntile(parts).over(order)).cache()
    return [numbered.where(F.col("part") == i + 1).drop("part") for i in range(parts)]


def landed(spark, folder, frames, first=0):
    """Writes each frame as a file of its own and streams them all, one for each micro-batch."""
    for i, frame in enumerate(frames, first):
        frame.coalesce(1).write.parquet(f"{folder}/{i:05d}")
    return stream_topic(spark, f"{folder}/*", max_files_per_trigger=1)
