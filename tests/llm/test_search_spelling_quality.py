"""Ranked search and spelling variants against brute force, the quality classifier by held-out accuracy; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookpulse.llm import search as engine
from bookpulse.llm.classifier import fit_quality, indicators, score_quality
from bookpulse.llm.search import build_index, search
from bookpulse.llm.spelling import letter_runs, near_words, spelling_variants

# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, row string, score string, word int, good string, shard int"


def frame(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", 2) for i, t in texts], SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_search(docs: dict[int, str | None], query: str, most: int) -> list[tuple[int, int]]:
    """Every document scored with every term."""
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t or ""))) for i, t in docs.items()}
    size, total = sum(1 for c in terms.values() if c), sum(sum(c.values()) for c in terms.values())
    found = []
    for i, counts in terms.items():
        score = 0
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(query)):
            if counts[term]:
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * sum(term in c for c in terms.values()) + 1)))
                score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * (25 + 75 * sum(counts.values()) * size // total)))
        if score > 0:
            found.append((-score, i))
    return [(i, -score) for score, i in sorted(found)[:most]]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "Éclair", "éclair", "naïve", "x1", "42", *("".join(rng.choices("abcde", k=3)) for _ in range(60))]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, weights=[40] + [1] * 65, k=rng.choice([1, 5, 30, 200]))) for _ in range(700)]
    texts += [None, "", " \t...", texts[5], texts[5], "THE the-the", "lone " * 4000]
    docs = dict(enumerate(texts))
    queries = ["the the éclair", "Éclair 42 x1 " + " ".join(vocabulary[20:40]), "the", "unknownterm", "", None, "lone", texts[5], " ".join(vocabulary)]
    rows = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    # Small ranges, blocks and groups, so that lists are skipped and blocks rejected.
    monkeypatch.setattr(engine, "RANGE", 16)
    monkeypatch.setattr(engine, "TOGETHER", 4)
    index = build_index(frame(spark, list(docs.items())).coalesce(2))
    found = search(index, rows, 7).orderBy("item_id", "rank").collect()
    for item, query in enumerate(queries):
        own = [r for r in found if r["item_id"] == item]
        assert [(r["doc_id"], r["score"]) for r in own] == plain_search(docs, query or "", 7)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
    assert search(build_index(frame(spark, [])), rows).count() == 0
    assert search(index, rows.where("false")).count() == 0


def test_search_keeps_rows_without_an_id_and_repeated_items(spark):
    index = build_index(frame(spark, [(None, "apple pie"), (4, "apple pie"), (4, "apple pie"), (9, "pear")]))
    rows = spark.createDataFrame([(1, "apple"), (1, "pear"), (None, "pear")], "item_id long, text string")
    found = sorted(((r["item_id"] or 0, r["rank"], r["doc_id"] or 0) for r in search(index, rows).collect()))
    assert found == [(0, 1, 9), (1, 1, 4), (1, 1, 9), (1, 2, 4), (1, 3, 0)]


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 6))): rng.choice([2, 3, 9, 10, 60, 400]) for _ in range(220)}
    words |= {"aaaa": 50, "aaaaa": 10, "aaa": 250, "aab": 1, "été": 7}
    rows = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)], "word string")
    kept = {w: n for w, n in words.items() if n >= 2 and len(w) >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        longer, shorter = max(a, b, key=len), min(a, b, key=len)
        return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))

    form, count = {}, {}
    for word, n in kept.items():
        others = [x for x in kept if near(word, x)]
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        form[word], count[word] = best if best and kept[best] >= 5 * n else None, len(others)
    found = spelling_variants(rows, 3, 2).collect()
    assert len(found) == len(kept)
    for row in found:
        root = row["word"]
        while form[root]:
            root = form[root]
        assert tuple(row) == (row["word"], form[row["word"]], root, kept[row["word"]], count[row["word"]], kept.get(form[row["word"]]))
    assert spelling_variants(rows.where("false")).count() == 0


def test_letter_runs(spark):
    docs = frame(spark, [(1, "Ünder THE sea-side x2y"), (2, None), (None, "ÀÉ"), (3, "")])
    assert sorted(r["word"] for r in letter_runs(docs, 2).collect()) == ["sea", "side", "the", "ÀÉ", "Ünder"]


def test_indicators_are_sets_of_tokens_and_pairs():
    grams, start = indicators([b"a b a b", b"", b"a b", "é!".encode()])
    sets = [set(grams[a:b].tolist()) for a, b in zip(start, start[1:])]
    assert [len(s) for s in sets] == [5, 0, 3, 3]  # a, b, "a b", "b a" and the mark of a repeated pair
    assert sets[2] < sets[0] and not sets[2] & sets[3]


@pytest.fixture(scope="module")
def judged(spark):
    """Good texts of plain words, bad ones of shouted words; odd labels and texts among them."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [(i, " ".join(word() if i % 3 else word().upper() + "!!" for _ in range(rng.randint(5, 60)))) for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (9999, 0)]
    return frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_is_learned_and_holds_for_new_texts(spark, judged):
    docs, labels = judged
    for bound in (50_000, 60):
        scored = score_quality(docs.where("doc_id >= 400"), fit_quality(docs, labels, per_class=bound)).select("row.doc_id", "score").collect()
        assert len(scored) == 200
        assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored) >= 196


def test_quality_of_odd_texts(spark, judged):
    docs, labels = judged
    odd = frame(spark, [(None, None), (1, ""), (1, "abcd " * 100_000), (1, "abcd")])
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = [r["score"] for r in score_quality(odd, fit_quality(docs, known)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert score_quality(odd.where("false"), fit_quality(docs.where("false"), labels)).count() == 0


def test_split_words_are_not_broadcast(spark):
    words = spark.range(50).select("id", F.concat(F.lit("letter"), F.col("id").cast("string")).alias("word"))
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
