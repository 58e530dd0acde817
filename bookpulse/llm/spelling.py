"""Grouping spelling variants: rare words next to a much more frequent one.

All words form two tries, one read forwards and one backwards, whose nodes are
numbered. A word split at a place is then a pair of integers: the node of what
lies before the place and that of what follows it. Two words differ in one
letter if they have the same pair around a skipped letter; one has a letter
more if its pair around that letter is the other's pair at an inserted place.
Words that share a pair differ in one letter only, so no more of them meet than
the alphabet has letters. They are counted and ranked as a group, not in pairs.

Joins ask for a sort-merge join: a split word makes many rows that Spark's size
estimate doesn't foresee, so it would broadcast them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import discard, lower_ascii, staged

LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least so many Latin letters in the whole texts, A-Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{max(1, least_letters)},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def numbered_nodes(paths: DataFrame, path: str, node: str) -> DataFrame:
    """Every distinct path from a trie's root with a number of its own."""
    return staged(paths.select(path).distinct().withColumn(node, F.monotonically_increasing_id()), node)


def split_words(words: DataFrame) -> DataFrame:
    """``before`` and ``after`` of each word around every letter and at every place between letters.

    ``letter`` tells the two kinds apart. ``first``: the letter differs from the
    one before it. Removing any of several equal letters in a row gives the
    same word, which counts once.
    """
    place = F.sequence(F.lit(0), F.length("word"))
    begin, letter = F.substr("word", F.lit(1), F.col("place")), F.substr("word", F.col("place") + 1, F.lit(1))
    placed = words.select("id", "word", F.explode(place).alias("place")).select(
        "id", begin.alias("before"), F.substr("word", F.col("place") + 1).alias("rest"),
        ((F.col("place") == 0) | (letter != F.substr("word", F.col("place"), F.lit(1)))).alias("first"))
    inserted = F.struct(F.col("rest").alias("after"), F.lit(False).alias("letter"))
    skipped = F.when(F.col("rest") != "", F.struct(F.substr("rest", F.lit(2)).alias("after"), F.lit(True).alias("letter")))
    return placed.select("id", "before", "first", F.inline(F.array_compact(F.array(inserted, skipped))))


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best_id`` of each word with near ones, of which ``best_id`` is the least."""
    splits = split_words(words)
    before, after = numbered_nodes(splits, "before", "prefix_node"), numbered_nodes(splits, "after", "suffix_node")
    pairs = splits.join(before.hint("merge"), "before").join(after.hint("merge"), "after").select("prefix_node", "suffix_node", "id", "letter", "first")
    pair = Window.partitionBy("prefix_node", "suffix_node")
    least = lambda rows: F.min(F.when(rows, F.col("id"))).over(pair)
    longer = F.col("letter") & F.col("first")
    met = pairs.withColumns({"replaced": F.count_if("letter").over(pair) - 1, "top": least(F.col("letter")), "shorter": least(~F.col("letter")),
                             "n_longer": F.count_if(longer).over(pair), "longer": least(longer)})
    met = met.withColumn("second", least(F.col("letter") & (F.col("id") != F.col("top"))))
    other = F.when(F.col("id") == F.col("top"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    found = met.select("id", F.when(F.col("letter"), F.col("replaced") + shorter.isNotNull().cast("int")).otherwise(F.col("n_longer")).alias("n"),
                       F.when(F.col("letter"), F.least(other, shorter)).otherwise(F.col("longer")).alias("best_id"))
    return found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best_id").alias("best_id"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` ends. Each round doubles the steps taken; forms must not form a circle."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = staged(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = longer
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each frequent word of ``occurrences``.

    Words have at least ``least_letters`` code points and occur ``least_count``
    times. Near words differ by one inserted, deleted or replaced code point;
    ``n_near`` counts them. A word's form is its most frequent near word (of
    equals the least by code points) if that is ``ratio`` times as frequent as
    the word, else null. ``root`` is the last form reached from a word, or the
    word itself. Null words are ignored; ``ratio`` must be above 1.
    """
    words = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = staged(words.where(F.col("n") >= least_count), "words")
    # Ids in order of preference: most frequent first, then by code points.
    words = staged(words.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    best = words.select(F.col("id").alias("best_id"), F.col("word").alias("best"), F.col("n").alias("best_n"))
    near = words.join(near_words(words).hint("merge"), "id", "left").join(best.hint("merge"), "best_id", "left")
    is_form = F.col("best_n") >= ratio * F.col("n")
    judged = staged(near.select("word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(is_form, F.col("best_n")).alias("form_n")), "variants")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
