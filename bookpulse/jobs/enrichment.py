"""Jobs of the enrichment stage: the sample, its size, the enriched table and marts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.jobs.common import Run
from bookpulse.operators import sampling
from bookpulse.operators.sentiment import fit_sentiment_model, star_label
from bookpulse.operators.text import with_terms
from bookpulse.plans.enrichment import enrich_sample, scored_terms, write_enriched, write_monthly_sentiment
from bookpulse.sources.schemas import BASE_COLUMNS


def eligible_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parents with at least twenty recent polar reviews."""
    return sampling.eligible_parents(Run(spark, source_dir, "eligible").lazy_base)


def purposeful_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent polar reviews of eligible parents; stops when empty, warns when small."""
    run = Run(spark, source_dir, "sample")
    sampling.check_sample(run.sample)
    return run.sample.select(*BASE_COLUMNS)


def assess_sample_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sample's size classified against two million rows within a quarter."""
    return sampling.assess_sample_size(Run(spark, source_dir, "sample-size").sample)


def write_enriched_sample(run: Run, sentiment: DataFrame | PipelineModel | None = None) -> DataFrame:
    """The enriched sample, written and registered; sentiment by the supplied term weights unless a model is given."""
    sample = run.stored_sample
    sampling.check_sample(sample)
    enriched, _ = enrich_sample(run.spark, sample, run.source("lemma_forms"), run.source("stop_words"),
                                sentiment or run.source("sentiment_terms"))
    return write_enriched(run.spark, enriched, run.lake)


def _sentiment_rows(run: Run) -> DataFrame:
    """Enriched rows without the topic columns: the sample rows with terms and
    their sentiment, which the topic model does not change."""
    return with_terms(scored_terms(run.sample, run.source("lemma_forms"), run.source("stop_words"),
                                   run.source("sentiment_terms")))


def build_enriched_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled reviews with sentiment, dominant topic and keywords, written by
    year and month and registered; returns the stored table."""
    return write_enriched_sample(Run(spark, source_dir, "enriched"))


def enrich_with_trained_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched sample with sentiment by a classifier, trained on the star
    ratings of all reviews outside the sample and seeing only their text."""
    run = Run(spark, source_dir, "trained-sentiment")
    labelled = sampling.outside_sample(run.stored_base).select("text_processed", star_label().alias("label"))
    return write_enriched_sample(run, fit_sentiment_model(labelled))


def monthly_sentiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched reviews per month and sentiment label, from the stored table."""
    run = Run(spark, source_dir, "monthly-sentiment")
    return write_monthly_sentiment(spark, write_enriched_sample(run), run.lake)


def sentiment_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment split per parent product in the enriched sample."""
    rows = _sentiment_rows(Run(spark, source_dir, "sentiment-parent"))
    return rows.groupBy("parent_asin", "sentiment_label").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
    )


def sentiment_rating_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched reviews per star rating and sentiment label."""
    rows = _sentiment_rows(Run(spark, source_dir, "sentiment-crosstab"))
    return rows.groupBy("rating", "sentiment_label").agg(F.count(F.lit(1)).alias("review_count"))


def topic_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched reviews per month and dominant topic, with the topic's keywords."""
    enriched = write_enriched_sample(Run(spark, source_dir, "topic-share"))
    return enriched.groupBy("year", "month", "dominant_topic", "topic_keywords").agg(
        F.count(F.lit(1)).alias("review_count")
    )
