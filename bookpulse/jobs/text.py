"""Jobs over review text: tokens, terms, vocabulary, vectors, sentiment and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.jobs.common import Run
from bookpulse.operators import reports, sentiment, text, topics
from bookpulse.plans.enrichment import fit_review_topics as fit_topic_model
from bookpulse.plans.enrichment import mixtures_of, scored_terms

KEYS = ["user_id", "asin"]


def _terms(run: Run) -> DataFrame:
    """Every sample row with its terms (possibly none)."""
    return text.terms_of(run.sample, run.source("lemma_forms"), run.source("stop_words"))


def _docs(run: Run) -> DataFrame:
    """Sample rows with at least one term."""
    return text.text_to_terms(run.sample, run.source("lemma_forms"), run.source("stop_words"))


def tokenize_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered whitespace tokens of each sampled review's lower-cased text."""
    run = Run(spark, source_dir, "tokens")
    return text.tokenize(run.sample).select(*KEYS, "tokens")


def normalize_review_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens reduced to lower-case ASCII word characters; empty ones dropped."""
    run = Run(spark, source_dir, "normalized-tokens")
    return text.normalize_tokens(text.tokenize(run.sample)).select(*KEYS, "tokens")


def lemmatize_review_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised tokens replaced by their dictionary lemmas."""
    run = Run(spark, source_dir, "lemmas")
    tokens = text.normalize_tokens(text.tokenize(run.sample)).select(*KEYS, "tokens")
    return text.lemmatize(tokens, run.source("lemma_forms")).select(*KEYS, "tokens")


def remove_review_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lemmatised tokens without English stop words, as ``terms``."""
    return _terms(Run(spark, source_dir, "stop-words")).select(*KEYS, "terms")


def review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content terms of each sampled review; reviews with none are left out."""
    return _docs(Run(spark, source_dir, "terms")).select(*KEYS, "terms")


def build_term_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent terms among those in at least five reviews (at most 10,000)."""
    return text.build_vocabulary(_docs(Run(spark, source_dir, "vocabulary")))


def term_count_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw in-vocabulary term counts per review and term."""
    docs = _docs(Run(spark, source_dir, "term-counts"))
    return text.count_vectors(docs, text.build_vocabulary(docs)).select(
        *KEYS, "term_index", "term", "term_count"
    )


def topic_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven heaviest terms of each topic of a supplied topic-term table."""
    return topics.keywords_from_weights(Run(spark, source_dir, "topic-keywords").source("topic_terms"))


def dominant_topic_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index of the largest component of each stored mixture vector."""
    vectors = Run(spark, source_dir, "dominant-topic").source("embeddings")
    return topics.dominant_topic(vectors).select("vec_id", "dominant_topic")


def embed_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fixed-length normalised feature vector per sampled review."""
    run = Run(spark, source_dir, "embeddings")
    return sentiment.embed_text(run.sample).select(*KEYS, "embedding")


def score_sentiment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment probabilities per sampled review from the supplied term weights."""
    run = Run(spark, source_dir, "sentiment-scores")
    return sentiment.score_with_weights(_terms(run), run.source("sentiment_terms")).select(
        *KEYS, "positive_probability", "negative_probability"
    )


def label_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive, negative or neutral label and its score per sampled review."""
    run = Run(spark, source_dir, "sentiment-labels")
    scored = scored_terms(run.sample, run.source("lemma_forms"), run.source("stop_words"),
                          run.source("sentiment_terms"))
    return scored.select(*KEYS, "sentiment_label", "sentiment_score")


def train_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """A classifier fitted on sampled text with star labels, scored on held-out reviews."""
    return sentiment.train_sentiment(Run(spark, source_dir, "sentiment-model").sample)


def fit_review_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the fifteen-topic model; returns each topic's ten heaviest terms."""
    run = Run(spark, source_dir, "topic-model")
    fitted = fit_topic_model(spark, _terms(run))
    if fitted.model is None:
        return spark.createDataFrame([], "topic int, terms array<string>")
    described = topics.model_topic_terms(fitted.model, fitted.vocabulary, 10)
    return topics.keywords_from_weights(described, 10).select(
        "topic", F.split("topic_keywords", ", ").alias("terms")
    )


def review_topic_mixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic mixture and dominant topic of each review with terms."""
    run = Run(spark, source_dir, "topic-mixtures")
    fitted = fit_topic_model(spark, _terms(run))
    return mixtures_of(fitted).select(
        *KEYS, "topic_distribution", "dominant_topic"
    )


def complaint_terms_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each term occurs in unhappy and in happy reviews of a department."""
    return reports.complaint_terms(_docs(Run(spark, source_dir, "complaint-terms")))
