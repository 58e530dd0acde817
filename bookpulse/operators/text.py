"""Review text to terms: tokens, normalisation, lemmas, stop words, vocabulary.

Token arrays are transformed with higher-order functions, so every row is
processed inside the JVM with no Python and no shuffle. Only the vocabulary
(an aggregate over the corpus) shuffles, and only one row per term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions.lookup import drop_tokens, replace_tokens
from bookpulse.functions.strings import ascii_word_chars, ascii_words, whitespace_tokens

REVIEW_KEYS = ("user_id", "asin")

# Vocabulary defaults for topic modelling.
VOCABULARY_SIZE = 10_000
MIN_DOC_FREQ = 5


def tokenize(df: DataFrame, col: str = "text_processed", out: str = "tokens") -> DataFrame:
    """Split text into maximal runs of non-ASCII-whitespace characters."""
    return df.withColumn(out, whitespace_tokens(col))


def normalize_tokens(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Lower-case each token and strip all but ASCII letters, digits and '_';
    tokens left empty are dropped, order and repeats kept."""
    cleaned = F.transform(col, lambda t: ascii_word_chars(t))
    return df.withColumn(col, F.filter(cleaned, lambda t: t != F.lit("")))


def words_of(df: DataFrame, col: str = "text_processed", out: str = "tokens") -> DataFrame:
    """The same tokens as ``tokenize`` and ``normalize_tokens`` give, in one step."""
    return df.withColumn(out, ascii_words(col))


def lemmatize(df: DataFrame, lemmas: DataFrame, col: str = "tokens",
              form: str = "form", lemma: str = "lemma") -> DataFrame:
    """Replace tokens equal to a dictionary form by its lemma."""
    return replace_tokens(df, col, lemmas, form, lemma)


def remove_stopwords(df: DataFrame, words: DataFrame, col: str = "tokens", out: str = "terms",
                     word: str = "word") -> DataFrame:
    """Drop tokens equal to a stop word, ignoring case; repeats of others stay."""
    return drop_tokens(df, col, out, words, word, ignore_case=True)


def terms_of(df: DataFrame, lemmas: DataFrame, words: DataFrame, col: str = "text_processed") -> DataFrame:
    """Tokenize, normalise, lemmatise and remove stop words into ``terms``
    (every row kept, possibly with an empty array)."""
    tokens = words_of(df, col)
    return remove_stopwords(lemmatize(tokens, lemmas), words).drop("tokens")


def with_terms(df: DataFrame) -> DataFrame:
    """Rows that have at least one term."""
    return df.filter(F.size("terms") > 0)


def text_to_terms(df: DataFrame, lemmas: DataFrame, words: DataFrame, col: str = "text_processed") -> DataFrame:
    """Tokenize, normalise, lemmatise and remove stop words into ``terms``, and
    drop rows left with no terms (they never reach the enriched table)."""
    return with_terms(terms_of(df, lemmas, words, col))


def build_vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ,
                     col: str = "terms") -> DataFrame:
    """Most frequent terms among those found in at least ``min_df`` rows.

    Occurrences and document counts come from one aggregation over two
    exploded views of the terms; ``orderBy`` then ``limit`` is a top-k, so
    only ``size`` rows reach the final numbering.
    """
    occurrences = docs.select(F.explode(col).alias("term"), F.lit(1).alias("_occ"), F.lit(0).alias("_doc"))
    documents = docs.select(F.explode(F.array_distinct(col)).alias("term"), F.lit(0).alias("_occ"),
                            F.lit(1).alias("_doc"))
    counts = occurrences.unionByName(documents).groupBy("term").agg(
        F.sum("_occ").cast("long").alias("term_count"), F.sum("_doc").cast("long").alias("doc_count")
    )
    top = counts.filter(F.col("doc_count") >= min_df).orderBy(
        F.col("term_count").desc(), F.col("term").asc()
    ).limit(size)
    order = Window.orderBy(F.col("term_count").desc(), F.col("term").asc())
    return top.select(
        "term", (F.row_number().over(order) - 1).cast("int").alias("term_index"), "term_count", "doc_count"
    )


def count_vectors(docs: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = REVIEW_KEYS,
                  col: str = "terms") -> DataFrame:
    """One row per document and in-vocabulary term with its raw count.

    The vocabulary holds at most the configured number of terms, so it is
    broadcast; the aggregation's partial step combines each document's terms
    before the shuffle.
    """
    exploded = docs.select(*keys, F.explode(col).alias("term"))
    joined = exploded.join(F.broadcast(vocabulary.select("term", "term_index")), "term", "inner")
    return joined.groupBy(*keys, "term_index", "term").agg(F.count(F.lit(1)).alias("term_count"))
