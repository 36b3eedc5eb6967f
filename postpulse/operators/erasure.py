"""Erasing everything that the service stores about users who ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.records import decode_values
from postpulse.schemas import POST_SCHEMA

TOPICS = ("post_records", "market_post_records", "sentiment_records", "alert_records")
#: Serving tables with their row ids.
ROW_IDS = {"sentiment_analysis": "id", "alert_events": "id", "notification_outbox": "message_id",
           "delivery_receipts": "receipt_id"}

USER_AND_TEXT = T.StructType([f for f in POST_SCHEMA.fields if f.name in ("user", "text")])


def _is_one_of(name: Column, users: Sequence[str]) -> Column:
    return F.coalesce(name.isin(*users), F.lit(False))


def _marked(table: DataFrame, gone: DataFrame) -> DataFrame:
    """Marks the rows that share a value with ``gone``, which has one column of that table."""
    column = gone.columns[0]
    values = gone.where(F.col(column).isNotNull()).distinct().withColumn("_found", F.lit(True))
    return (table.join(values, column, "left")
            .select(*table.columns, F.col("_found").isNotNull().alias("_erase")))


def split_by_users(tables: dict[str, DataFrame], users: Sequence[str]
                   ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each table that stay, and a list of those to erase: source, partition, row_id.

    ``tables`` holds the four topics and four serving tables named above.  A topic record belongs to
    a user by its key or by the user field of its value; names compare exactly.  Alerts and messages
    go by their user name, receipts with their message.  Labelled texts name nobody, so they go if an
    erased record holds the same text, whoever else wrote it too.
    """
    marked = {}
    for name in TOPICS:
        posts = decode_values(tables[name], USER_AND_TEXT, tables[name].columns)
        named = (_is_one_of(F.col("key").cast("string"), users) | _is_one_of(F.col("user"), users))
        marked[name] = posts.withColumn("_erase", named)
    for name in ("alert_events", "notification_outbox"):
        marked[name] = tables[name].withColumn("_erase", _is_one_of(F.col("username"), users))
    texts = [marked[name].where("_erase AND text != ''").select("text") for name in TOPICS]
    marked["sentiment_analysis"] = _marked(
        tables["sentiment_analysis"], texts[0].union(texts[1]).union(texts[2]).union(texts[3]))
    marked["delivery_receipts"] = _marked(
        tables["delivery_receipts"], marked["notification_outbox"].where("_erase").select("message_id"))

    left = {name: rows.where("NOT _erase").select(*tables[name].columns) for name, rows in marked.items()}
    erased = None
    for name, rows in marked.items():
        partition = F.col("partition") if name in TOPICS else F.lit(None).cast("int")
        row_id = F.col(ROW_IDS.get(name, "offset")).cast("bigint")
        found = rows.where("_erase").select(F.lit(name).alias("source"), partition.alias("partition"),
                                            row_id.alias("row_id"))
        erased = found if erased is None else erased.union(found)
    return left, erased
