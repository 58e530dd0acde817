"""The text operators over a folder of tables, one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm.bpe import encoding_digests
from bookpulse.llm.classifier import fit_quality, score_quality
from bookpulse.llm.common import held_out, read_table
from bookpulse.llm.exact import exact_duplicates
from bookpulse.llm.language import fit_languages, identify_language
from bookpulse.llm.markov import score_documents
from bookpulse.llm.near import near_duplicate_classes
from bookpulse.llm.packing import pack_documents
from bookpulse.llm.quality import judge_quality
from bookpulse.llm.search import build_index, search
from bookpulse.llm.substrings import remove_repeated_passages
from bookpulse.llm.suffixes import remove_repeated_bytes
from bookpulse.llm.urls import Rule, judge_urls

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the ids is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out("doc_id", 4)))
    judged = identify_language(docs.select("doc_id", "text"), model)
    return judged.select("row.doc_id", held_out("row.doc_id", 4).alias("held_out"), "lang_pred", "score")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def substring_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that occur in earlier ones."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def suffix_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and how many documents it is linked to."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model that a seventh of the ids is held out from."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs.select("doc_id", "text", held_out("doc_id", 7).alias("held_out")), "held_out")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a classifier that a fifth of the ids is held out from."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs.where(~held_out("doc_id", 5, 0)), read_table(spark, folder, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
