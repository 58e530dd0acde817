"""Which reviewers will be back: a classifier on how often and how lately they reviewed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HABITS = ("reviews", "recent", "products", "months", "idle", "span", "pace")


def habits(reviews: DataFrame, until: datetime) -> DataFrame:
    """Each reviewer's habits in the reviews up to ``until``: how many, how lately, over how long."""
    time, days = F.col("review_time"), lambda since: F.greatest(F.lit(0.0), (F.lit(until).cast("double") - since.cast("double")) / 86400)
    measures = reviews.filter(time <= F.lit(until)).groupBy("user_id").agg(
        F.count("*").alias("reviews"), F.count_if(days(time) < 365).alias("recent"), F.count_distinct("asin").alias("products"),
        F.count_distinct(F.date_trunc("month", time)).alias("months"), days(F.max(time)).alias("idle"), days(F.min(time)).alias("span"))
    measures = measures.withColumn("pace", (F.col("span") - F.col("idle")) / F.col("reviews"))
    return measures.select("user_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in HABITS])


def return_probabilities(reviews: DataFrame, as_of: datetime, horizon: timedelta) -> DataFrame:
    """For every reviewer up to ``as_of`` the chance of another review within ``horizon``.

    Learned from the reviewers known one horizon earlier and whether they came
    back by ``as_of``; later reviews are never looked at. If all or none of them
    did, everybody gets their share, smoothed by one reviewer of each kind,
    which is a half with nothing to learn from.
    """
    known = reviews.filter(F.col("review_time") <= F.lit(as_of)).select("user_id", "asin", "review_time").checkpoint()
    back = known.filter(F.col("review_time") > F.lit(as_of - horizon)).select("user_id", F.lit(1.0).alias("returned")).distinct()
    past = habits(known, as_of - horizon).join(back, "user_id", "left").fillna(0.0, ["returned"]).checkpoint()
    now, (total, returned) = habits(known, as_of), past.agg(F.count("*"), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
    if returned in (0, total):
        return now.select("user_id", F.lit((returned + 1) / (total + 2)).alias("return_probability"))
    together = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="returned", regParam=1e-4).fit(together.transform(past))
    return model.transform(together.transform(now)).select("user_id", vector_to_array("probability")[1].alias("return_probability"))
