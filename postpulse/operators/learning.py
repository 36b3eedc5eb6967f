"""Learned models: a sentiment classifier and an hourly volume forecast.

The classifier is a Spark ML pipeline trained on stored sentiment events, so it
generalises past the two word lists (other inflections, words near the listed
ones).  The forecast fits an exponentially weighted linear trend to each
hashtag's hourly counts using closed-form sums, a single partial aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import ASCII_WHITESPACE_RUN, SENTIMENT_LABELS


def training_examples(events: DataFrame) -> DataFrame:
    """(text, label) pairs from sentiment events with text and a known label.

    Labels are cleaned of case and edge blanks (``Positivo``, `` negativo``);
    unknown labels such as ``otro`` and nulls are left out.
    """
    label = F.lower(F.trim(F.col("sentiment")))
    return (events.where(F.col("text").isNotNull())
            .select("text", label.alias("label"))
            .where(F.col("label").isin(*SENTIMENT_LABELS)))


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 1e-4,
                       max_iter: int = 30) -> Pipeline:
    """Tokenise like the word-list rule, hash binary term features, fit a
    multinomial logistic regression."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens",
                               pattern=ASCII_WHITESPACE_RUN, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features,
                   binary=True)
    indexer = StringIndexer(inputCol="label", outputCol="label_index",
                            stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index",
                            family="multinomial", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokenizer, tf, indexer, lr])


def train_sentiment_classifier(events: DataFrame, **params) -> PipelineModel:
    """Fits the pipeline on cleaned sentiment events."""
    return sentiment_pipeline(**params).fit(training_examples(events))


def predict_sentiment(model: PipelineModel, posts: DataFrame,
                      keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Labels posts with text using a trained model.

    Returns ``keep`` columns, user, hashtag, text, predicted label and its
    probability.
    """
    labels = model.stages[2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_label.transform(model.transform(posts.where(F.col("text").isNotNull())))
    return scored.select(*keep, "user", "hashtag", "text", "predicted",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def held_out_accuracy(events: DataFrame, test_fraction: float = 0.2, seed: int = 7,
                      **params) -> tuple[float, int]:
    """Accuracy of a model trained on the rest, measured on a random held-out part.

    Returns (accuracy, test rows).
    """
    examples = training_examples(events)
    train, test = examples.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = sentiment_pipeline(**params).fit(train)
    predicted = model.transform(test)
    row = predicted.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double")),
                        F.count(F.lit(1))).first()
    return float(row[0] or 0.0), int(row[1])


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Posts per hashtag and UTC event hour, for hours with a post.

    An event time more than an hour after the post's arrival is a wrong date, not an
    observation, and would move the hour to forecast; such posts are left out.
    """
    known = posts.where("hashtag IS NOT NULL AND event_time <= arrival + INTERVAL 1 HOUR")
    return (known.groupBy("hashtag", utc_hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts")))


def hashtag_volume_forecast(series: DataFrame, decay: float = 0.7) -> DataFrame:
    """Next-hour post forecast per hashtag from its hourly counts.

    Fits posts = a + b * t by least squares with weight ``decay ** age`` (age in hours before
    the last hour of the whole series), then evaluates at the next hour and clips at zero.  A
    hashtag's history runs from its first hour to that last hour.  Hours without posts add
    nothing to the sums over posts, and the sums over weights have a closed form, so missing
    hours need no rows.
    """
    last = series.agg(F.max("hour")).first()[0]
    last_hour = F.lit(last).cast("timestamp")
    age = (F.unix_seconds(last_hour) - F.unix_seconds("hour")) / 3600.0
    weighted = F.pow(F.lit(decay), age) * F.col("posts")
    n, d = F.col("history_hours").cast("double"), decay
    dn = F.pow(F.lit(d), n)
    # Sums of d**k, k * d**k and k**2 * d**k over the ages k from 0 to n - 1.
    sw = (1 - dn) / (1 - d)
    swk = (d - n * dn + (n - 1) * dn * d) / (1 - d) ** 2
    swkk = (d + d * d - n * n * dn + (2 * n * n - 2 * n - 1) * dn * d
            - (n - 1) * (n - 1) * dn * d * d) / (1 - d) ** 3
    sums = (series.groupBy("hashtag")
            .agg(F.sum(weighted).alias("swy"), F.sum(-age * weighted).alias("swty"),
                 F.coalesce(F.max(F.when(age == 0, F.col("posts"))), F.lit(0)).alias("last_hour_posts"),
                 (F.max(age) + 1).cast("bigint").alias("history_hours"))
            .withColumns({"sw": sw, "swt": -swk, "swtt": swkk}))
    denom = F.col("sw") * F.col("swtt") - F.col("swt") * F.col("swt")
    slope = F.when(F.col("history_hours") > 1,
                   (F.col("sw") * F.col("swty") - F.col("swt") * F.col("swy")) / denom
                   ).otherwise(F.lit(0.0))
    level = (F.col("swy") - F.col("slope") * F.col("swt")) / F.col("sw")
    return (sums.withColumn("slope", slope).withColumn("level", level)
            .select("hashtag", (last_hour + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
                    F.greatest(F.lit(0.0), F.col("level") + F.col("slope"))
                    .alias("forecast_posts"),
                    F.col("last_hour_posts").cast("bigint").alias("last_hour_posts"),
                    F.col("slope").alias("trend_per_hour"), "history_hours"))
