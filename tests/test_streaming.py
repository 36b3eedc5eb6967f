"""Streaming jobs: restarts, replays, late posts, retries, sessions and what their state holds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import at, by_arrival, landed, post_value, records
from postpulse.operators import posts as post_ops
from postpulse.operators.posts import prepare_posts
from postpulse.plans import  streams, tables, trends
from postpulse.schemas import TRENDS_TOPIC
from postpulse.session import STATE_ON_DISK
from postpulse.sources import stream_topic
from postpulse.sources.topics import kafka_records
from postpulse.streaming import jobs
from postpulse.streaming.sinks import FolderSinks, ServiceSinks, read_written

TREND_COLUMNS = ["hashtag", "window_start", "window_end", "post_count", "total_likes"]


@pytest.fixture(scope="module", autouse=True)
def state_on_disk(spark):
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    yield
    for key in STATE_ON_DISK:
        spark.conf.unset(key)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_matches_uninterrupted_run(spark, sf0001, tmp_path):
    topic = tables.topic(spark, sf0001, "post_records")
    for i, part in enumerate(by_arrival(topic, 4)):  # a topic of several files
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "post_records.parquet"))
    restarted = streams.trend_stream_restart(spark, str(tmp_path), stop_after=2)
    assert _same(restarted.select(TREND_COLUMNS), trends.trending_windows(spark, sf0001).select(TREND_COLUMNS))


def test_restart_takes_the_rest_at_once(spark, tmp_path, monkeypatch):
    # Made-up posts in 12 files, all in one trending window.
    for i in range(12):
        part = records(spark, [post_value(seconds=i)], partition=i)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "post_records.parquet"))
    sinks = FolderSinks(str(tmp_path / "sinks"))
    monkeypatch.setattr(streams, "_sinks", lambda *_: sinks)
    assert streams.trend_stream_restart(spark, str(tmp_path)).agg(F.max("post_count")).first()[0] == 12
    batches = [f for f in os.listdir(f"{sinks.checkpoint('trend_topic')}/commits") if f.isdigit()]
    assert 2 <= len(batches) < 12


def test_quiet_topic_gives_empty_results(spark, tmp_path):
    # Made-up posts: nothing trends, nothing raises an alert, and no post has text, user or hashtag.
    posts = records(spark, [post_value(text=None, hashtag=None, user=None),
                            post_value(text=None, hashtag=None, user=None, seconds=90)])
    posts.write.parquet(str(tmp_path / "post_records.parquet"))
    posts.limit(0).write.parquet(str(tmp_path / "trend_records.parquet"))
    for job in (streams.trend_detection_job, streams.alert_detection_job,
                streams.sentiment_analysis_job, streams.trend_stream_restart,
                streams.trend_stream_watermark, streams.serving_sink_exactly_once,
                streams.streaming_app_job, streams.alert_burst_users_stream,
                streams.hashtag_minute_counts_stream, streams.trend_window_upsert,
                streams.user_sessions_stream, streams.user_sessions_watermarked):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    assert streams.post_retry_dedup(spark, str(tmp_path)).count() == 2


def test_new_checkpoint_keeps_earlier_rows(spark, sf0001, tmp_path):
    sinks, rows = FolderSinks(str(tmp_path)), []
    for run in range(2):
        sinks.checkpoint = lambda name, run=run: str(tmp_path / f"checkpoints-{run}" / name)
        stream = stream_topic(spark, f"{sf0001}/post_records.parquet")
        jobs.await_all(spark, jobs.start_sentiment_analysis(stream, sinks, jobs.AVAILABLE_NOW))
        rows.append(spark.read.parquet(sinks.table_path(jobs.SENTIMENT_TABLE)).count())
    assert rows[1] == 2 * rows[0] > 0


def _stored_posts(spark, folder, frames, first=0):
    table = jobs.distinct_records_table(spark, f"{folder}/posts", jobs.RAW_POST_SCHEMA)
    stream = jobs.stored_posts(landed(spark, f"{folder}/landing", frames, first))
    jobs.await_all(spark, [jobs.start_keyed_table(stream, table, "posts", f"{folder}/checkpoint",
                                                  jobs.AVAILABLE_NOW)])
    return table


def test_each_post_is_stored_once(spark, odd, tmp_path):
    topic = tables.topic(spark, odd, "post_records").cache()
    whole = _stored_posts(spark, tmp_path / "one", [topic]).read()
    wanted = post_ops.first_arrivals(topic).select("partition", "offset")
    readable = post_ops.prepare_posts(topic).where(
        "coalesce(user, text, hashtag, likes, timestamp, sensitive) IS NOT NULL").select("partition", "offset")
    assert _same(whole.select("partition", "offset"), wanted.intersect(readable))
    parts = by_arrival(topic, 5)
    _stored_posts(spark, tmp_path / "five", parts[:2])
    table = _stored_posts(spark, tmp_path / "five", parts[2:], first=2)  # resumes from the checkpoint
    assert _same(table.read(), whole)
    # Retries in later batches write nothing.
    assert spark.read.parquet(f"{tmp_path}/five/posts/changes").count() == whole.count()
    assert _same(_stored_posts(spark, tmp_path / "backwards", parts[::-1]).read(), whole)


def test_closed_sessions_never_change(spark, tmp_path):
    # Made-up posts.  ana's second post comes exactly 5 minutes after the first, eva's a second earlier.
    batches = [[("ana", 0), ("eva", 0)], [("ana", 300), ("eva", 299)], [("clock", 4000)], [("clock", 8000)]]
    frames = [records(spark, [post_value(user=u, seconds=s) for u, s in batch]) for batch in batches]
    sinks, seen = FolderSinks(str(tmp_path)), []
    for i, frame in enumerate(frames):  # every batch after a restart
        sessions = jobs.closed_sessions(prepare_posts(landed(spark, str(tmp_path / "landing"), [frame], i)), "1 hour")
        jobs.await_all(spark, [jobs.start_query(sessions, "sessions", sinks.table("sessions"),
                                                sinks.checkpoint("sessions"), jobs.AVAILABLE_NOW)])
        rows = read_written(spark, sinks.table_path("sessions"), sessions.schema)
        rows = rows.select(sessions.columns).collect()
        assert len(set(rows)) == len(rows)
        seen.append(set(map(tuple, rows)))

    def session(user, start, end, posts):
        return user, at(start).replace(tzinfo=None), at(end).replace(tzinfo=None), posts

    early = {session("ana", 0, 300, 1)}
    final = early | {session("ana", 300, 600, 1), session("eva", 0, 599, 2), session("clock", 4000, 4300, 1)}
    assert seen == [set(), set(), early, final]


def test_watermark_shrinks_the_state(spark, tmp_path):
    # Made-up posts of two hours, one batch each.
    batches = [[post_value(hashtag=f"#{i}", seconds=hour + i) for i in range(20)] for hour in (0, 3600)]
    held = {}
    for watermark in (None, "1 minute"):
        sinks = FolderSinks(f"{tmp_path}/{'bounded' if watermark else 'growing'}")
        for i, batch in enumerate(batches):  # the second batch after a restart
            stream = landed(spark, f"{sinks.root}/landing", [records(spark, batch)], i)
            jobs.await_all(spark, jobs.start_trend_detection(stream, sinks, jobs.AVAILABLE_NOW, watermark))
            held[watermark, i] = jobs.query_state(spark, sinks.checkpoint("trend_topic")).count()
    assert held[None, 0] == 60 and held[None, 1] == 120
    assert held["1 minute", 1] <= 60


def test_service_sinks_write_to_their_services(monkeypatch):
    from postpulse.streaming import sinks as module

    called = []
    monkeypatch.setattr(module, "kafka_topic_sink", lambda *a: called.append(a))
    monkeypatch.setattr(module, "jdbc_table_sink", lambda *a: called.append(a))
    sinks = ServiceSinks("/shared", "broker:9092", "jdbc:postgresql://db/posts", {"user": "app"})
    sinks.topic(TRENDS_TOPIC)
    sinks.table("alert_events")
    assert called == [("broker:9092", TRENDS_TOPIC),
                      ("jdbc:postgresql://db/posts", "alert_events", {"user": "app"})]
    assert sinks.checkpoint("q") == "/shared/checkpoints/q"


def test_kafka_columns_are_renamed(spark):
    kafka = spark.sql("SELECT binary('k') AS key, binary('v') AS value, 't' AS topic, 0 AS partition, "
                      "1L AS offset, now() AS timestamp, 0 AS timestampType")
    assert kafka_records(kafka).columns == ["key", "value", "topic", "partition", "offset",
                                            "timestamp", "timestamp_type"]
