"""Sentiment: a supplied linear model over terms, labels, features and a
classifier fitted on star ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.lookup import sum_token_weights
from bookpulse.operators.text import REVIEW_KEYS, words_of

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"

# Probability a label needs before it is used; below it a review is neutral.
LABEL_THRESHOLD = 0.6

# Tasks per core in each step of fitting a classifier.
TASKS_PER_CORE = 2

# Size of the hashed feature vector of a review.
EMBEDDING_SIZE = 256


def score_with_weights(df: DataFrame, weights: DataFrame, col: str = "terms", term: str = "term",
                       weight: str = "weight") -> DataFrame:
    """Logistic scores from summed term weights (repeats counted, unlisted 0):
    ``positive_probability = 1 / (1 + exp(-z))`` and its complement."""
    scored = sum_token_weights(df, col, "_z", weights, term, weight)
    positive = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))
    return scored.withColumn("positive_probability", positive).withColumn(
        "negative_probability", F.lit(1.0) - F.col("positive_probability")
    ).drop("_z")


def label_sentiment(df: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """``sentiment_label`` and ``sentiment_score`` from the two probabilities.

    A label needs at least ``threshold``; otherwise (or with a NULL
    probability) the review is neutral and scores 0.0.
    """
    pos = F.col("positive_probability").cast("double")
    neg = F.col("negative_probability").cast("double")
    label = F.when(pos >= threshold, F.lit(POSITIVE)).when(neg >= threshold, F.lit(NEGATIVE)).otherwise(
        F.lit(NEUTRAL)
    )
    score = F.when(pos >= threshold, pos).when(neg >= threshold, neg).otherwise(F.lit(0.0))
    return df.withColumns({"sentiment_label": label, "sentiment_score": score.cast("double")})


def monthly_sentiment(enriched: DataFrame) -> DataFrame:
    """Reviews per (year, month, sentiment_label); absent combinations get no row."""
    return enriched.groupBy("year", "month", "sentiment_label").agg(F.count(F.lit(1)).alias("review_count"))


def embed_text(df: DataFrame, col: str = "text_processed", size: int = EMBEDDING_SIZE) -> DataFrame:
    """A fixed-length, L2-normalised vector of hashed term counts per review,
    as ``embedding`` (array of doubles)."""
    tokens = words_of(df, col, "_tokens")
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=size).transform(tokens)
    normed = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0).transform(tf)
    return normed.withColumn("embedding", vector_to_array("_vec")).drop("_tokens", "_tf", "_vec")


def star_label(rating: str = "rating"):
    """'positive' for 4 and 5 stars, 'negative' for 1 and 2, NULL otherwise."""
    r = F.col(rating)
    return F.when(r >= 4, F.lit(POSITIVE)).when(r <= 2, F.lit(NEGATIVE))


def fit_sentiment_model(labelled: DataFrame, col: str = "text_processed", features: int = 1 << 16,
                        label: str = "label") -> PipelineModel:
    """Fit a logistic regression on hashed, IDF-weighted tokens of ``col`` with
    ``label`` ('positive' or 'negative') as the target.

    Fitting reads the token counts several times, so they are worked out once
    and kept until it ends. They are spread evenly, because each step waits for
    the slowest task.
    """
    tasks = TASKS_PER_CORE * labelled.sparkSession.sparkContext.defaultParallelism
    spread = labelled.select(col, F.when(F.col(label) == POSITIVE, 1.0).otherwise(0.0).alias("_y")).repartition(tasks)
    counter = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    train = counter.transform(words_of(spread, col, "_tokens")).select("_tf", "_y").persist()
    pipeline = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_y", maxIter=50, regParam=0.01,
                           probabilityCol="_prob", predictionCol="_pred", rawPredictionCol="_raw"),
    ])
    try:
        return PipelineModel([counter, *pipeline.fit(train).stages])
    finally:
        train.unpersist()


def apply_sentiment_model(df: DataFrame, model: PipelineModel, col: str = "text_processed") -> DataFrame:
    """Adds ``positive_probability`` and ``negative_probability`` from a fitted model."""
    scored = model.transform(words_of(df, col, "_tokens")).withColumn("positive_probability", vector_to_array("_prob")[1])
    return scored.withColumn("negative_probability", F.lit(1.0) - F.col("positive_probability")).drop(
        "_tokens", "_tf", "_features", "_prob", "_pred", "_raw"
    )


def classify_sentiment(df: DataFrame, model: DataFrame | PipelineModel, terms: str = "terms",
                       text: str = "text_processed") -> DataFrame:
    """Sentiment probabilities per review from either a supplied ``(term,
    weight)`` table applied to ``terms`` or a model fitted on star ratings
    applied to ``text``."""
    if isinstance(model, DataFrame):
        return score_with_weights(df, model, terms)
    return apply_sentiment_model(df, model, text)


def train_sentiment(sample: DataFrame, holdout: float = 0.2, seed: int = 42,
                    col: str = "text_processed", features: int = 1 << 16) -> DataFrame:
    """Fit on star-labelled reviews and score the held-out ones.

    The split depends on a hash of reviewer and variant alone, so a review is
    on the same side however rows are partitioned; the model sees only the text. Returns ``user_id, asin, label,
    positive_probability, predicted_label`` for the held-out rows only.

    The labelled text is checkpointed: fitting and scoring read it several
    times, and the sample behind it is costly to draw.
    """
    rated = sample.withColumn("label", star_label()).filter(F.col("label").isNotNull())
    labelled = rated.select("user_id", "asin", col, "label").checkpoint()
    held_out = F.pmod(F.xxhash64("user_id", "asin", F.lit(seed)), F.lit(10_000)) < round(10_000 * holdout)
    model = fit_sentiment_model(labelled.filter(~held_out), col, features)
    scored = apply_sentiment_model(labelled.filter(held_out), model, col)
    return scored.select(
        "user_id", "asin", "label", "positive_probability",
        F.when(F.col("positive_probability") >= 0.5, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias(
            "predicted_label"
        ),
    )
