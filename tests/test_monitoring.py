"""The classifier compared with the word-list label, and what a user posted before an alert."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import at, post_value, records
from postpulse.operators import monitoring as operators
from postpulse.operators.posts import with_event_time
from postpulse.operators.records import decode_posts
from postpulse.plans import monitoring


def test_classifier_mostly_agrees_with_the_rule(spark, sf001):
    total = monitoring.sentiment_model_vs_rule_hourly(spark, sf001).agg(
        F.sum("posts").alias("posts"), F.sum("disagreements").alias("disagreements")).first()
    assert total.posts > 0
    assert total.disagreements <= 0.1 * total.posts


def test_context_covers_the_day_before_an_alert(spark):
    # Made-up posts of one user, in seconds since the start of a day.
    day, noon = 86_400, 43_200
    values = [post_value(seconds=s, text=text, sensitive=flag) for s, text, flag in [
        (noon - 1, "odio", "true"), (noon, "odio", "false"), (day - 1, "hola", "true"),
        (day, "odio", "false"), (day + noon, "hola", "true"), (3 * day, "hola", "true")]]
    posts = with_event_time(decode_posts(records(spark, values)))
    context = operators.alert_user_context(posts)
    found = {r.offset: (r.prior_posts, r.prior_negative, r.prior_alerts,
                        r.previous_post and r.previous_post.timestamp()) for r in context.collect()}
    start = at(0).timestamp()
    assert found == {0: (0, 0, 0, None), 2: (2, 2, 1, start + noon), 4: (3, 2, 1, start + day),
                     5: (0, 0, 0, None)}
    # A frame that moves at both ends is added up anew for every row.
    assert "RangeFrame, -" not in context._jdf.queryExecution().optimizedPlan().toString()
