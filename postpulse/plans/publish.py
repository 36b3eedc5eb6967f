"""Jobs that leave their results where later sessions find them.

Reports, cleaned serving tables, quarantined records and the outbox are published below the
session's warehouse (see ``published``): each run replaces the previous version as a whole.  Every
job returns the rows that it published.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import erasure
from postpulse.operators import posts as post_ops
from postpulse.operators import records as rec
from postpulse.operators import reports as report_ops
from postpulse.operators import sentiment as sentiment_ops
from postpulse.plans import alerts, dashboard, reports, sentiment, tables
from postpulse.published import Published, service_table

TOTALS_SCHEMA = ("hashtag string, total_posts bigint, total_likes bigint, windows_appeared bigint, "
                 "positivo bigint, negativo bigint, neutro bigint")
COVERED_SCHEMA = "topic string, partition int, offset bigint"
#: Users to erase when none are named.
DEFAULT_ERASED = ("radio_vecinal_fm", "marcador_envivo")


def _shown(report: DataFrame, *order) -> DataFrame:
    report.orderBy(*order).show(truncate=False)
    return report


def top_hashtags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes and shows the 10 hashtags with the highest summed post counts."""
    found = reports.top_hashtags(spark, data_dir)
    written = service_table(spark, "top_hashtags_report").publish(rows=found)["rows"]
    order = F.desc_nulls_last("total_posts"), F.asc_nulls_first("hashtag")
    return _shown(written, *order).orderBy(*order)


def sentiment_by_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes and shows the number of events per hashtag and label."""
    found = sentiment.sentiment_by_hashtag(spark, data_dir)
    return _shown(service_table(spark, "sentiment_by_hashtag_report").publish(rows=found)["rows"], "hashtag")


def batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both batch reports in one run; returns their rows together."""
    parts = [top_hashtags_report(spark, data_dir).withColumn("report", F.lit("top_hashtags")),
             sentiment_by_hashtag_report(spark, data_dir)
             .withColumn("report", F.lit("sentiment_by_hashtag"))]
    return (parts[0].unionByName(parts[1], allowMissingColumns=True)
            .select("report", "hashtag", "total_posts", "total_likes", "windows_appeared",
                    "positivo", "negativo", "neutro"))


def sentiment_serving_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the sentiment serving table with its rows minus replayed copies."""
    found = dashboard.sentiment_serving_dedup(spark, data_dir)
    return service_table(spark, "sentiment_analysis").publish(rows=found)["rows"]


def alert_serving_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the alert serving table with its rows minus replayed copies."""
    found = dashboard.alert_serving_dedup(spark, data_dir)
    return service_table(spark, "alert_events").publish(rows=found)["rows"]


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes usable post records and, apart from them, the others with their reason.

    Shows the number of records per reason and returns the quarantined ones.
    """
    clean, bad = post_ops.split_quarantine(tables.topic(spark, data_dir, "post_records"))
    written = service_table(spark, "checked_posts").publish(clean=clean, quarantine=bad)
    _shown(post_ops.quarantine_counts(written["quarantine"]), "reason")
    return written["quarantine"]


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes a notification message for every alert as the outbox."""
    found = alerts.alert_notifications(spark, data_dir)
    return service_table(spark, "alert_outbox").publish(rows=found)["rows"]


def _beyond(offsets: list) -> Column:
    """Whether a record lies beyond the given last offsets, one for each partition."""
    beyond = ~F.col("partition").isin([row.partition for row in offsets])
    for row in offsets:
        beyond = beyond | ((F.col("partition") == row.partition) & (F.col("offset") > row.offset))
    return beyond


def update_report_totals(store: Published, trends: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Adds the records of both topics that no earlier run has covered to the stored totals.

    The totals and the last covered offset of each partition are published together, so a run
    counts each record once or, if it fails, changes neither.  Records that arrive during a run
    wait for the next; a run without new records publishes nothing.  Returns the totals: per
    hashtag the sums over its trend records and the number of its sentiment events by label.
    """
    topics = {"trends": trends, "sentiments": sentiments}
    covered = store.read("covered", COVERED_SCHEMA).collect()
    fresh, reached = {}, []
    for name, records in topics.items():
        known = [row for row in covered if row.topic == name]
        fresh[name] = records.where(_beyond(known))
        last = fresh[name].groupBy("partition").agg(F.max("offset").alias("offset")).collect()
        fresh[name] = fresh[name].where(~_beyond(last))
        moved = {row.partition for row in last}
        reached += [(name, row.partition, row.offset) for row in last]
        reached += [tuple(row) for row in known if row.partition not in moved]
    stored = store.read("totals", TOTALS_SCHEMA)
    if sorted(reached) == sorted(map(tuple, covered)):
        return stored
    parts = [report_ops.hashtag_totals(rec.decode_trend_events(fresh["trends"], keep=())),
             sentiment_ops.sentiment_by_hashtag(rec.decode_sentiment_events(fresh["sentiments"], keep=()))]
    rows = stored.unionByName(parts[0], allowMissingColumns=True).unionByName(
        parts[1], allowMissingColumns=True)
    counts = ("windows_appeared", "positivo", "negativo", "neutro")
    totals = rows.groupBy("hashtag").agg(
        F.sum("total_posts").alias("total_posts"), F.sum("total_likes").alias("total_likes"),
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    offsets = store.spark.createDataFrame(reached, COVERED_SCHEMA)
    return store.publish(totals=totals, covered=offsets)["totals"]


def hashtag_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals of every hashtag, kept between runs over the same folder of topics."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return update_report_totals(service_table(spark, f"hashtag_totals/{folder}"),
                                tables.topic(spark, data_dir, "trend_records"),
                                tables.topic(spark, data_dir, "sentiment_records"))


def erase_users(store: Published, found: dict[str, DataFrame], users: Sequence[str]) -> DataFrame:
    """Publishes the tables without these users' rows, all at once, and a list of the erased rows.

    A run that fails leaves the current version as it was and can be repeated in full.  Earlier
    versions, listed by ``store.superseded()``, still hold the erased rows until they are deleted.
    """
    left, erased = erasure.split_by_users(found, users)
    return store.publish(**left, erased=erased)["erased"]


def user_erasure(spark: SparkSession, data_dir: str, users: Sequence[str] = DEFAULT_ERASED) -> DataFrame:
    """Erases the records of users who ask for it from every table; returns the erased rows' ids."""
    found = {name: tables.topic(spark, data_dir, name) for name in erasure.TOPICS}
    found |= {name: tables.serving(spark, data_dir, name) for name in erasure.ROW_IDS}
    return erase_users(service_table(spark, "without_erased_users"), found, users)
