"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one measure of a document with a cutoff of its stratum.
Documents labelled good are the holdout: a cutoff is allowed only if the exact
binomial (Clopper-Pearson) upper bound of its false-rejection rate stays
below its part of the stratum's accepted risk. The error level is divided among all strata and
rules (Bonferroni); within one of them the cutoffs are tested in order from
the most lenient on, which needs no further correction. Of the allowed cutoffs
the one that best separates bad from good documents is used.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import SPACE, staged

SYMBOLS = "[#*$%&|<>]"
# Parts per thousand of a document's characters, words or lines.
MEASURES = {
    "symbols": lambda: F.col("n_symbols") / F.col("word_chars"),
    "repeated_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "capitals": lambda: F.col("n_capitals") / F.col("word_chars"),
}


def with_repeated_words(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many of ``words`` lie in windows of three words that occur at least twice.

    Windows are compared by hash first. Only those whose hash occurs again
    are then sorted and compared word by word, so the count is exact.
    """
    word = lambda i: F.get("words", i)
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    position = F.lit((1 << 32) - 1)

    def neighbours(array: str, value):
        """The elements that equal the one before or after them by ``value``."""
        return F.filter(array, lambda x, i: same(value(x), value(F.get(array, i - 1))) | same(value(x), value(F.get(array, i + 1))))

    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    frame = frame.withColumn("hashes", F.transform(starts, lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))))
    # The upper half of the hash and the position in one number, for texts in which a hash occurs again.
    packed = F.sort_array(F.transform("hashes", lambda h, i: h.bitwiseAND(F.lit(-1 << 32)) + i))
    frame = frame.withColumn("packed", F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), packed))
    frame = frame.withColumn("likely", neighbours("packed", lambda x: F.shiftright(x, 32)))
    windows = F.transform("likely", lambda x: _let(x.bitwiseAND(position).cast("int"), lambda i: F.struct(
        F.struct(word(i).alias("a"), word(i + 1).alias("b"), word(i + 2).alias("c")).alias("window"), i.alias("i"))))
    frame = frame.withColumn("windows", F.sort_array(windows))
    frame = frame.withColumn("starts", F.sort_array(F.transform(neighbours("windows", lambda x: x["window"]), lambda x: x["i"])))
    covered = F.transform("starts", lambda i, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - i, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, new: n + new)
    return (frame.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
            .drop("hashes", "packed", "likely", "windows", "starts"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of words, characters, symbols and repetitions of each whole text.

    A null text has no words. The stratum of a null value is the empty string.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    frame = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        F.array_remove(F.split(text, SPACE + "+", -1), "").alias("words"),
                        lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    return with_repeated_words(frame).select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"), "n_capitals")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def most_rejections(n: Column, risk: float, error: Column) -> Column:
    """The most rejections among ``n`` good documents for which the upper bound of the rate is at most ``risk``.

    That is the largest k with P(Binomial(n, risk) <= k) <= error, or -1. Terms
    are summed from their logarithms, so that large n do not underflow.
    """
    odds = F.lit(risk / (1 - risk))
    start = n * F.log(F.lit(1 - risk))
    state = lambda log, total, best: F.struct(
        log.cast("double").alias("log"), total.cast("double").alias("total"), best.cast("long").alias("best"))
    return F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1), F.ceil(n * risk)).cast("long")),
        state(start, F.exp(start), F.when(F.exp(start) <= error, 0).otherwise(-1)),
        lambda s, k: _let(s["log"] + F.log(F.greatest(n - k + 1, F.lit(1e-300)) / k * odds), lambda log: state(
            log, s["total"] + F.exp(log), F.when(s["total"] + F.exp(log) <= error, k).otherwise(s["best"]))),
        lambda s: s["best"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Per stratum and measure the ``cutoff`` above which a document is rejected.

    With probability 1 - ``error`` the cutoffs of every stratum together reject
    at most a share ``risk`` of its good documents; each measure may reject an
    equal part of that. Where too few labels exist
    for that, or no cutoff separates bad from good, there is none. Rows of
    ``labels`` without an id or a quality count for nothing; a document
    labelled twice has its lower quality.
    """
    quality = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), level(name).alias("level")) for name in MEASURES)))
    # At most 1,001 levels for each stratum and measure, however many labels there are.
    levels = (measured.where(~base_failed()).join(quality, "doc_id").select("stratum", "quality", values.alias("v"))
              .groupBy("stratum", "v.measure", "v.level")
              .agg(F.sum((F.col("quality") > 0).cast("long")).alias("good"), F.sum((F.col("quality") <= 0).cast("long")).alias("bad")))
    own = Window.partitionBy("stratum", "measure")
    above = own.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    tests = levels.select("stratum").distinct().agg((F.count("*") * len(MEASURES)).alias("tests"))
    candidates = levels.select("stratum", "measure", "level", F.sum("good").over(own).alias("n"),
                               F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
                               F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"))
    limits = (levels.groupBy("stratum", "measure").agg(F.sum("good").alias("n")).join(F.broadcast(tests))
              .select("stratum", "measure", most_rejections(F.col("n"), risk / len(MEASURES), error / F.col("tests")).alias("most")))
    # A wrongly rejected good document weighs as much as ten bad ones that stay.
    gain = F.col("bad_above") - 10 * F.col("good_above")
    return (candidates.join(limits, ["stratum", "measure"]).where((F.col("good_above") <= F.col("most")) & (gain > 0))
            .groupBy("stratum", "measure").agg(F.max_by("level", F.struct(gain, "level")).alias("cutoff")))


def level(name: str) -> Column:
    """The measure in parts per thousand, 0 for a document without words."""
    return F.coalesce(F.least(F.lit(1000), F.floor(1000 * MEASURES[name]())), F.lit(0)).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``.

    A document is kept unless the base rule fails or a measure exceeds its
    stratum's cutoff. Repeated rows are judged alike; an empty label table
    leaves the base rule alone.
    """
    measured = staged(measure_documents(docs, stratum), "measures")
    cutoffs = choose_cutoffs(measured, labels, risk, error).groupBy("stratum").agg(
        *(F.max(F.when(F.col("measure") == name, F.col("cutoff"))).alias(f"most_{name}") for name in MEASURES))
    passed = F.lit(True)
    for name in MEASURES:
        passed &= F.coalesce(level(name) <= F.col(f"most_{name}"), F.lit(True))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passed).alias("kept"))
