"""Sliding windows, thresholds, late data and the changelog reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import at, landed, post_value, records
from postpulse.operators import sentiment, trends
from postpulse.operators.posts import prepare_posts
from postpulse.schemas import TRENDS_TOPIC
from postpulse.session import run_folder
from postpulse.streaming import jobs
from postpulse.streaming.sinks import FolderSinks

# Post times (seconds after the base time) of five micro-batches; the last post
# is late: it belongs to the first windows but arrives after second 600.
BATCHES = [[1, 2, 3, 4, 5, 6], [11, 12], [600], [601], [7]]
ARRIVALS = [[1, 2, 3, 4, 5, 6], [11, 12], [600], [605], [700]]


def _late_data_records(spark, batches=BATCHES, arrivals=ARRIVALS):
    values, arrive = [], []
    for times, arr in zip(batches, arrivals):
        values += [post_value(seconds=t) for t in times]
        arrive += arr
    return records(spark, values, arrivals=arrive)


def _as_map(df, count_col="post_count"):
    return {int((r.window_start - at(0).replace(tzinfo=None)).total_seconds()): r[count_col]
            for r in df.collect()}


def test_window_membership_and_threshold(spark):
    # Five posts in a window emit nothing; a sixth makes it trend.
    five = prepare_posts(records(spark, [post_value(seconds=t) for t in [1, 2, 3, 4, 5]]))
    assert trends.trending_windows(five).count() == 0
    edge = prepare_posts(records(spark, [post_value(seconds=30)]))
    starts = sorted(_as_map(trends.hashtag_window_counts(edge)))
    assert starts == [10, 20, 30]


def test_likes_sum_is_64_bit_and_null_when_unparsed(spark):
    posts = prepare_posts(records(spark, [post_value(likes="2147483647", seconds=1),
                                          post_value(likes="1", seconds=2),
                                          post_value(hashtag="#x", likes="n/a", seconds=1)]))
    counts = {(r.hashtag, r.window_start): r.total_likes
              for r in trends.hashtag_window_counts(posts).collect()}
    assert set(v for (h, _), v in counts.items() if h == "#h") == {2147483648}
    assert set(v for (h, _), v in counts.items() if h == "#x") == {None}


def test_window_counts_sum_to_three_times_posts(spark, sf0001):
    from postpulse.plans import tables
    posts = tables.posts(spark, sf0001)
    counted = posts.where(F.col("hashtag").isNotNull() & F.col("event_time").isNotNull()).count()
    total = trends.hashtag_window_counts(posts).agg(F.sum("post_count")).first()[0]
    assert total == 3 * counted


def _stream_final(spark, watermark):
    sinks = FolderSinks(run_folder(spark, "test-late"))
    frames = [records(spark, [post_value(seconds=t) for t in times], arrivals=arr)
              for times, arr in zip(BATCHES, ARRIVALS)]
    jobs.await_all(spark, jobs.start_trend_detection(
        landed(spark, f"{sinks.root}/landing", frames), sinks, jobs.AVAILABLE_NOW, watermark=watermark))
    return _as_map(jobs.final_trends(spark, sinks.topic_path(TRENDS_TOPIC)))


def test_stream_without_watermark_counts_late_post(spark):
    assert _stream_final(spark, None) == {-20: 7, -10: 9, 0: 9}


def test_stream_with_watermark_drops_late_post(spark):
    assert _stream_final(spark, "1 minute") == {-20: 6, -10: 8, 0: 8}


def test_pivot_keeps_unknown_labels_and_null_hashtags(spark):
    events = spark.createDataFrame([("#a", "positivo"), (None, "neutro"), ("#b", "otro")],
                                   "hashtag string, sentiment string")
    got = {r.hashtag: (r.positivo, r.negativo, r.neutro)
           for r in sentiment.sentiment_by_hashtag(events).collect()}
    assert got == {"#a": (1, 0, 0), None: (0, 0, 1), "#b": (0, 0, 0)}
