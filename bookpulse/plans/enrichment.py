"""Enrichment job: sentiment, topics and keywords for the rule-based sample."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.sentiment import NEUTRAL, classify_sentiment, label_sentiment, monthly_sentiment
from bookpulse.operators.text import build_vocabulary, terms_of, with_terms
from bookpulse.operators.topics import (
    MAX_ITERATIONS, NO_KEYWORDS, NO_TOPIC, NUM_TOPICS, SEED, FittedTopics, attach_topic_keywords, fit_topics,
    keywords_from_weights, model_topic_terms, term_vectors, topic_mixtures,
)
from bookpulse.plans.lake import Lake
from bookpulse.sources.catalog import register_table
from bookpulse.sources.readers import read_partitioned
from bookpulse.sources.schemas import BASE_COLUMNS, ENRICHED_COLUMNS
from bookpulse.sources.sinks import overwrite_partitions, stored_schema, write_partitioned

log = logging.getLogger(__name__)

ENRICHED_TABLE = "reviews_enriched_sample"
MONTHLY_SENTIMENT_TABLE = "monthly_sentiment_summary_sample"
ENRICHED_PARTITIONS = ("year", "month")
# Tasks per core in each step of the topic fit.
TASKS_PER_CORE = 2


@dataclass
class TopicModel:
    vocabulary: DataFrame
    vectors: DataFrame          # documents with count vectors (or the documents alone without a model)
    model: FittedTopics | None  # None when no term reaches the vocabulary
    k: int = NUM_TOPICS


def scored_terms(sample: DataFrame, lemmas: DataFrame, words: DataFrame, sentiment: DataFrame | PipelineModel) -> DataFrame:
    """Every sample row with its terms and sentiment label and score, by supplied term weights or a fitted model."""
    return label_sentiment(classify_sentiment(terms_of(sample, lemmas, words), sentiment))


def fit_review_topics(spark: SparkSession, docs: DataFrame, k: int = NUM_TOPICS,
                      max_iter: int = MAX_ITERATIONS, seed: int = SEED) -> TopicModel:
    """Vocabulary, count vectors and the fitted topic model for the documents that have terms.

    The documents are checkpointed first so that the text chain runs once; a
    filter on the terms before that would work them out a second time. The
    iterative fit reads a checkpoint of the count vectors alone, spread evenly
    because each of its steps waits for the slowest task.
    """
    docs = with_terms(docs.checkpoint(eager=True))
    vocab_rows = build_vocabulary(docs).collect()
    vocabulary = spark.createDataFrame(vocab_rows, "term string, term_index int, term_count bigint, doc_count bigint")
    if not vocab_rows:
        return TopicModel(vocabulary, docs, None, k)
    vectors = term_vectors(docs, vocabulary)
    spread = vectors.select("features").repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    model = fit_topics(spread.checkpoint(eager=True), k=k, max_iter=max_iter, seed=seed)
    return TopicModel(vocabulary, vectors, model, k)


def mixtures_of(topics: TopicModel) -> DataFrame:
    """Topic mixtures of the documents; all zeros (topic 0) without a model."""
    if topics.model is None:
        zeros = F.array_repeat(F.lit(0.0), topics.k)
        return topics.vectors.withColumns({"topic_distribution": zeros, "dominant_topic": F.lit(0)})
    return topic_mixtures(topics.vectors, topics.model)


def project_enriched(df: DataFrame) -> DataFrame:
    """The base columns plus the four enrichments, with their defaults."""
    return df.select(
        *BASE_COLUMNS,
        F.coalesce(F.col("sentiment_label"), F.lit(NEUTRAL)).alias("sentiment_label"),
        F.coalesce(F.col("sentiment_score"), F.lit(0.0)).cast("double").alias("sentiment_score"),
        F.coalesce(F.col("dominant_topic"), F.lit(NO_TOPIC)).cast("int").alias("dominant_topic"),
        F.coalesce(F.col("topic_keywords"), F.lit(NO_KEYWORDS)).alias("topic_keywords"),
    )


def enrich_sample(spark: SparkSession, sample: DataFrame, lemmas: DataFrame, words: DataFrame,
                  sentiment: DataFrame | PipelineModel, k: int = NUM_TOPICS, max_iter: int = MAX_ITERATIONS,
                  seed: int = SEED) -> tuple[DataFrame, TopicModel]:
    """The enriched rows (sample rows with at least one term) and the topic model."""
    docs = scored_terms(sample, lemmas, words, sentiment)
    topics = fit_review_topics(spark, docs, k, max_iter, seed)
    if topics.model is None:
        # No vocabulary, so no mixture: the topic defaults apply.
        return project_enriched(topics.vectors.withColumns(
            {"dominant_topic": F.lit(None).cast("int"), "topic_keywords": F.lit(None).cast("string")})), topics
    mixed = topic_mixtures(topics.vectors, topics.model)
    keywords = keywords_from_weights(model_topic_terms(topics.model, topics.vocabulary))
    return project_enriched(attach_topic_keywords(mixed, keywords)), topics


def write_enriched(spark: SparkSession, enriched: DataFrame, lake: Lake) -> DataFrame:
    """Replace the written year/month partitions of the enriched table, register
    it and report the true written row count (after reviews without terms
    were dropped) in the log and as the table property ``written_rows``.
    Returns the stored table."""
    path = lake.curated(ENRICHED_TABLE)
    overwrite_partitions(enriched, path, ENRICHED_PARTITIONS)
    stored = read_partitioned(spark, path, stored_schema(enriched, ENRICHED_PARTITIONS))
    name = lake.table(lake.curated_db, ENRICHED_TABLE)
    register_table(spark, name, path, stored.schema, ENRICHED_PARTITIONS)
    written = stored.count()
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('written_rows' = '{written}')")
    log.info("enriched sample written: %d rows", written)
    return stored.select(*ENRICHED_COLUMNS)


def write_monthly_sentiment(spark: SparkSession, enriched_stored: DataFrame, lake: Lake) -> DataFrame:
    """Enriched rows per (year, month, sentiment_label), written by year."""
    path = lake.curated(MONTHLY_SENTIMENT_TABLE)
    summary = monthly_sentiment(enriched_stored).select("month", "sentiment_label", "review_count", "year")
    write_partitioned(summary, path, ("year",))
    stored = read_partitioned(spark, path, stored_schema(summary, ("year",)))
    register_table(spark, lake.table(lake.curated_db, MONTHLY_SENTIMENT_TABLE), path, stored.schema, ("year",))
    return stored
