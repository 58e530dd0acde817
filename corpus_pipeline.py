"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again by the next one, so a failure
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm.common import read_table, staged
from bookpulse.llm.exact import drop_exact_duplicates
from bookpulse.llm.language import UNKNOWN, fit_languages, identify_language
from bookpulse.llm.near import near_duplicate_classes
from bookpulse.llm.packing import pack_documents
from bookpulse.llm.queries import tokenizer_file
from bookpulse.llm.suffixes import remove_repeated_bytes


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, with ``lang`` filled in where it was missing; all if no language is known."""
    model = fit_languages(docs)
    if not model.families:
        return docs
    judged = identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return judged.select(*(F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else f"row.`{c}`" for c in docs.columns))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; null and empty texts count as one text, repeated rows as copies."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates; rows without an id stay."""
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without strings of 100 bytes that occur earlier; those of which only space is left go.

    A null text counts as empty and stays as an empty one.
    """
    left = remove_repeated_bytes(docs, characters=True).withColumn("text", F.col("left").cast("string"))
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else f"row.`{c}`" for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences; a null or empty text is its end token alone."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_similar),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
