"""Watching the service: topic health, alert delivery, surges, and context for moderators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import is_alert, lexicon_hits, sentiment_label
from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import LABEL_NEGATIVE, NEGATIVE_WORDS, POSITIVE_WORDS

DAY_SECONDS = 86_400


def topic_health(topics: list[DataFrame]) -> DataFrame:
    """Per topic and partition: records, offset gaps, empty values, retries and silences.

    A retry is a record whose key and value arrived before in the same topic.  The longest
    silence is found within each minute first and then between minutes, so that no task has to
    order all arrivals of a partition.
    """
    records = reduce(DataFrame.unionByName, [t.select(
        "topic", "partition", "offset", "timestamp", "key", "value") for t in topics])
    place = ["topic", "partition"]
    totals = records.groupBy(*place).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.coalesce(F.length("value"), F.lit(0)) == 0).alias("empty_values"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    firsts = (records.groupBy("topic", "key", "value")
              .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
              .groupBy("topic", F.col("first.partition").alias("partition"))
              .agg(F.count(F.lit(1)).alias("firsts")))

    arrivals = records.select(*place, F.unix_micros("timestamp").alias("at")).withColumn(
        "minute", F.floor(F.col("at") / 60_000_000))
    inside = Window.partitionBy(*place, "minute").orderBy("at")
    minutes = (arrivals.withColumn("gap", F.col("at") - F.lag("at").over(inside))
               .groupBy(*place, "minute")
               .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")))
    between = Window.partitionBy(*place).orderBy("minute")
    gaps = (minutes.withColumn("before", F.col("first") - F.lag("last").over(between))
            .groupBy(*place).agg(F.max(F.greatest("gap", "before")).alias("gap")))
    return (totals.join(firsts, place, "left").join(gaps, place)
            .select(*place, "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("missing_offsets"),
                    "empty_values",
                    (F.col("records") - F.coalesce("firsts", F.lit(0))).alias("repeats"),
                    "first_arrival", "last_arrival",
                    (F.col("gap") / 1_000_000.0).alias("longest_gap_seconds")))


def delivery_status(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every outbox message with what its delivery receipts say.

    One receipt with status "delivered" settles a message, whatever others report.  The last
    status is that of the latest receipt; receipts without a time count as the earliest.
    """
    done = F.col("status") == "delivered"
    per_message = (receipts.where(F.col("message_id").isNotNull()).groupBy("message_id")
                   .agg(F.count(F.lit(1)).alias("receipts"), F.count_if(done).alias("done"),
                        F.min(F.when(done, F.col("reported_at"))).alias("delivered_at"),
                        F.max_by("status", F.struct("reported_at", "receipt_id"))
                        .alias("last_status")))
    return (outbox.select("message_id", "username", "recipient", "created_at")
            .join(per_message, "message_id", "left")
            .select("message_id", "username", "recipient", "created_at",
                    F.coalesce("receipts", F.lit(0)).alias("receipts"),
                    (F.coalesce("done", F.lit(0)) > 0).alias("delivered"),
                    "delivered_at", "last_status"))


def hashtag_surges(posts: DataFrame, threshold: int = 5) -> DataFrame:
    """Hours with over ``threshold`` posts of a hashtag, against its mean hour of the day before.

    Posts are counted per hour first; hours without posts count as zero in the mean.
    """
    hourly = (posts.where(F.col("hashtag").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("hashtag", utc_hour("event_time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("posts")))
    day_before = (Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour_start"))
                  .rangeBetween(-DAY_SECONDS, -1))
    baseline = F.coalesce(F.sum("posts").over(day_before), F.lit(0)) / F.lit(24.0)
    return (hourly.withColumn("baseline", baseline).where(F.col("posts") > threshold)
            .select("hashtag", "hour_start", "posts", "baseline",
                    F.when(F.col("baseline") > 0, F.col("posts") / F.col("baseline"))
                    .alias("surge")))


def alert_user_context(posts: DataFrame) -> DataFrame:
    """For every alert, the same user's posts of the 24 hours before it.

    Posts are summed per user and second, and each day also gets the rows of the day before.
    A task therefore orders at most two days of seconds, however busy a user is.  By time of day, the
    24 hours are what comes earlier on the same day and what doesn't on the day before, so running
    sums give them; a frame of 24 hours would add up all its rows again for every second.
    """
    label = sentiment_label(lexicon_hits("text", POSITIVE_WORDS), lexicon_hits("text", NEGATIVE_WORDS))
    posts = (posts.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
             .withColumn("alert", F.coalesce(is_alert("text", "sensitive"), F.lit(False))))
    seconds = (posts.withColumn("negative", F.col("text").isNotNull() & (label == LABEL_NEGATIVE))
               .groupBy("user", "event_time")
               .agg(F.count(F.lit(1)).alias("posts"), F.count_if("negative").alias("negative"),
                    F.count_if("alert").alias("alerts"))
               .withColumn("second", F.unix_seconds("event_time")))
    day, counts = F.floor(F.col("second") / DAY_SECONDS), ("posts", "negative", "alerts")
    dealt = (seconds.withColumn("time_of_day", F.col("second") - day * DAY_SECONDS)
             .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("day", day + F.col("later")))
    whole = Window.partitionBy("user", "day")
    earlier = whole.orderBy("time_of_day").rangeBetween(Window.unboundedPreceding, -1)
    same_day, day_before = F.col("later") == 0, F.col("later") == 1
    context = (dealt.select("user", "event_time", "second", "later", "alerts", *[
        (F.coalesce(F.sum(F.when(same_day, F.col(c)).otherwise(-F.col(c))).over(earlier), F.lit(0))
         + F.coalesce(F.sum(F.when(day_before, F.col(c))).over(whole), F.lit(0))).alias(f"prior_{c}")
        for c in counts],
        F.max(F.when(same_day, F.col("event_time"))).over(earlier).alias("today"),
        F.max(F.when(day_before, F.col("event_time"))).over(whole).alias("yesterday"))
        .where("later = 0 AND alerts > 0")
        .withColumn("previous_post", F.coalesce("today", F.when(
            F.unix_seconds("yesterday") >= F.col("second") - DAY_SECONDS, F.col("yesterday"))))
        .drop("second", "later", "alerts", "today", "yesterday"))
    return (posts.where("alert").select("partition", "offset", "user", "event_time", "text")
            .join(context, ["user", "event_time"])
            .select("partition", "offset", "user", "event_time", "text", "prior_posts",
                    "prior_negative", "prior_alerts", "previous_post"))
