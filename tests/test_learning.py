"""Learned models: held-out accuracy of the classifier, and the forecast
against a direct weighted least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np

from postpulse.operators import learning
from postpulse.operators.records import decode_values
from postpulse.plans import tables
from postpulse.schemas import SENTIMENT_EVENT_TEXT_SCHEMA


def test_classifier_held_out_accuracy(spark, sf001):
    events = decode_values(tables.topic(spark, sf001, "sentiment_records"),
                           SENTIMENT_EVENT_TEXT_SCHEMA, keep=())
    accuracy, rows = learning.held_out_accuracy(events, test_fraction=0.25, seed=11)
    assert rows > 500
    assert accuracy >= 0.85, accuracy


def test_forecast_matches_weighted_least_squares(spark):
    base = dt.datetime(2026, 5, 4)
    counts = [3, 5, 4, 8, 0, 9]
    series = spark.createDataFrame(
        [("#t", base + dt.timedelta(hours=i), c) for i, c in enumerate(counts)],
        "hashtag string, hour timestamp, posts bigint")
    row = learning.hashtag_volume_forecast(series, decay=0.7).first()
    t = np.arange(-len(counts) + 1, 1, dtype=float)
    w = 0.7 ** (-t)
    a = np.vstack([np.ones_like(t), t]).T * np.sqrt(w)[:, None]
    level, slope = np.linalg.lstsq(a, np.array(counts) * np.sqrt(w), rcond=None)[0]
    assert abs(row.trend_per_hour - slope) < 1e-9
    assert abs(row.forecast_posts - max(0.0, level + slope)) < 1e-9
    assert row.last_hour_posts == 9 and row.history_hours == 6
    assert row.forecast_hour == base + dt.timedelta(hours=6)


def test_hourly_counts_hold_observed_hours_only(spark):
    arrival = dt.datetime(2026, 5, 4, 12, 30)
    times = [dt.datetime(1970, 1, 2), dt.datetime(2026, 5, 4, 12, 1), dt.datetime(9999, 1, 1)]
    posts = spark.createDataFrame([("#t", t, arrival) for t in times],
                                  "hashtag string, event_time timestamp, arrival timestamp")
    series = learning.hourly_counts(posts)
    assert sorted(r.hour.year for r in series.collect()) == [1970, 2026]
    row = learning.hashtag_volume_forecast(series).first()
    assert row.forecast_hour == dt.datetime(2026, 5, 4, 13)
    assert row.history_hours > 490_000 and 0 < row.forecast_posts < 2
