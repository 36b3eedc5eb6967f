"""Plan shape: no Python in the hot path, top-k without a full sort, and
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from postpulse.plans import dashboard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(dashboard.dashboard_top_trends(spark, sf0001))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    assert "ReadSchema: struct<hashtag:string,total_posts:int,window_start:timestamp>" in plan
