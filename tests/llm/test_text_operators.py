"""The text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookpulse.llm.bpe import encode_documents
from bookpulse.llm.common import new_folder, staged
from bookpulse.llm.exact import drop_exact_duplicates, exact_duplicates
from bookpulse.llm.language import UNKNOWN, chosen_texts, fit_languages, identify_language
from bookpulse.llm.markov import Model, expected_counts, likelihoods, packed, packed_counts, score_documents, unpacked
from bookpulse.llm.near import near_duplicate_classes
from bookpulse.llm.packing import best_fit, pack_documents
from bookpulse.llm.quality import judge_quality, measure_documents, most_rejections
from bookpulse.llm.substrings import remove_repeated_passages
from bookpulse.llm.suffixes import remove_repeated_bytes
from bookpulse.llm.urls import Rule, judge_urls

# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, row string, words int, digest string"


def sentence(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(words)]


def texts() -> list[str | None]:
    """Made-up texts: plain ones, copies, near copies, shared passages, empty, null, very long and odd characters."""
    base = [" ".join(sentence(i, 120)) for i in range(12)]
    shared = " ".join(sentence(99, 70))
    near = base[0].split()
    near[60] = "changed"
    return [*base, base[3], "  " + base[3] + "\n", base[4].replace(" ", "  "), " ".join(near), shared + " " + base[5][:200], base[6][:300] + "\n" + shared,
            None, "", " \t\n", "short", "short", "one two three", "same " * 300, "same\n" * 40, " ".join(sentence(7, 6000)),
            "\u00a0 odd\u2003 spaces\x1c \r\n\n x <|endoftext|> it's 1234 😀😀 aaaa\u0301", "*** ### | A | B | THE END!! " * 12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], "x", 1, "y") for i, t in enumerate(texts())]
    return staged(spark.createDataFrame(rows, SCHEMA), "test-documents")


@pytest.fixture(scope="module")
def odd(spark, docs):
    """With rows that lack an id and rows that occur twice."""
    again = docs.where("doc_id IN (1, 18)")
    return staged(docs.union(again).union(again.withColumn("doc_id", F.lit(None).cast("long"))), "test-odd")


@pytest.fixture(scope="module")
def empty(spark):
    return staged(spark.createDataFrame([], SCHEMA), "test-empty")


def plain(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").orderBy("doc_id").collect()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_tokenizer(docs, odd, empty):
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for row in encode_documents(docs, tokenizer("byte_bpe_50k.json")).collect():
        ids = own.encode(plain(docs)[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == own.decode(ids, skip_special_tokens=False) == plain(docs)[row["doc_id"]]
    assert encode_documents(odd, tokenizer("byte_bpe_50k.json")).count() == odd.count()
    assert encode_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_is_gapless_and_equals_one_by_one_best_fit(docs, odd, empty):
    own, size = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 256
    rows = pack_documents(docs, tokenizer("word_bpe_49k.json"), size).orderBy("sequence_id", "offset").collect()
    lengths = {i: len(own.encode(t, add_special_tokens=False).ids) + 1 for i, t in plain(docs).items()}
    total = Counter()
    for row in rows:
        assert row["offset"] == total[row["sequence_id"]]
        total[row["sequence_id"]] += row["length"]
    assert max(total.values()) <= size
    by_doc = Counter()
    for row in rows:
        by_doc[row["doc_id"]] += row["length"]
    assert dict(by_doc) == lengths
    rooms: list[int] = []  # plain best fit, piece by piece
    for length in sorted((r["length"] for r in rows), reverse=True):
        best = min((r for r in rooms if r >= length), default=None)
        rooms.remove(best) if best is not None else None
        rooms.append((size if best is None else best) - length)
    assert len(total) == len(rooms)
    assert pack_documents(odd, tokenizer("word_bpe_49k.json"), size).where("piece = 0").count() == odd.count()
    assert pack_documents(empty, tokenizer("word_bpe_49k.json"), size).count() == 0
    assert best_fit({}, size) == []


def test_exact_duplicates(docs, odd, empty):
    for bits in (256, 4):  # four bits: nearly all texts share a digest, so full texts must decide
        found = {r["doc_id"]: r for r in exact_duplicates(docs, digest_bits=bits).collect()}
        groups: dict[str, list] = {}
        for i, text in plain(docs).items():
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
        for normal, members in groups.items():
            for _, i in members:
                assert (found[i]["keep_id"], found[i]["group_size"]) == (min(members)[1], len(members))
                assert found[i]["kept"] == (i == min(members)[1])
                assert found[i]["text_sha256"] == hashlib.sha256(normal.encode()).hexdigest()
    left = drop_exact_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(groups)
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [256, 4])
def test_exact_duplicates_of_earlier_calls(spark, bits):
    # Made-up texts; 3 repeats 1, 4 repeats 2 with more characters, 5 and 6 are equal and new.
    calls = [[(1, "same text"), (2, "a b"), (7, "once")], [(3, "sametext"), (4, "a  b"), (5, "new"), (6, "new")], [(8, None)]]
    state, found = new_folder(spark, "test-state"), []
    for rows in calls:
        docs = staged(spark.createDataFrame(rows, "doc_id long, text string"), "test-call")
        found.append({r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, state, bits).collect()})
    assert found == [{1: (1, 1, True), 2: (2, 1, True), 7: (7, 1, True)},
                     {3: (1, 2, False), 4: (4, 2, True), 5: (5, 2, True), 6: (5, 2, False)}, {8: (8, 1, True)}]


def test_dropping_duplicates_keeps_columns_of_any_name(spark):
    docs = staged(spark.createDataFrame([(1, "a", 7), (2, "a ", 8)], "doc_id long, text string, _place int"), "test-place")
    assert [tuple(r) for r in drop_exact_duplicates(docs).collect()] == [(2, "a ", 8)]


def test_repeated_passages_and_strings(docs, odd, empty):
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    seen: set = set()
    for i, text in plain(docs).items():
        words = text.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if tuple(words[k:k + 50]) in seen:
                gone[k:k + 50] = [True] * 50
        seen.update(tuple(words[k:k + 50]) for k in range(len(words) - 49))
        assert bytes(found[i]["text"]) == b" ".join(w for w, g in zip(words, gone) if not g)
    found, seen = {r["row"]["doc_id"]: r for r in remove_repeated_bytes(docs).collect()}, set()
    for i, text in plain(docs).items():
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert bytes(found[i]["left"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert found[i]["n_spans"] == (b"\0" + gone).count(b"\0\1")
    for operator in (remove_repeated_passages, remove_repeated_bytes):
        assert operator(odd).count() == odd.count()
        assert operator(empty).count() == 0
    for row in remove_repeated_bytes(docs, characters=True).collect():
        bytes(row["left"]).decode()  # no character is cut in two


def test_near_duplicates(docs, odd, empty):
    sets = {}
    for i, text in plain(docs).items():
        words = text.encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = {r["doc_id"]: r for r in near_duplicate_classes(docs).collect()}
    for i in sets:
        group, new = {i}, {i}
        while new := {k for j in new for k in linked[j]} - group:
            group |= new
        assert (found[i]["class_id"], found[i]["n_links"]) == (min(group), len(linked[i]))
    assert near_duplicate_classes(odd).count() == odd.count()
    assert near_duplicate_classes(empty).count() == 0


def test_language_model(docs, odd, empty):
    rows = score_documents(docs.withColumn("out", F.col("doc_id") % 5 == 2), "out").collect()
    words = {i: [*t.encode().lower().split(), b""] for i, t in plain(docs).items()}
    counts = Counter(w for i, own in words.items() if i % 5 != 2 for w in own)
    total = sum(counts.values())
    for row in rows:
        own = words[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        assert -math.inf < row["score"] < 0
    assert score_documents(odd.withColumn("out", F.lit(False)), "out").count() == odd.count()
    assert score_documents(docs.withColumn("out", F.lit(True)), "out").count() == docs.count()
    assert score_documents(empty.withColumn("out", F.lit(False)), "out").count() == 0


def test_forward_recursion_and_expected_counts_equal_all_paths():
    """Each sequence's probability and counts, summed over every path of states."""
    rng = np.random.default_rng(1)
    start, move, emit = rng.dirichlet(np.ones(8)), rng.dirichlet(np.ones(8), 8), rng.dirichlet(np.ones(5), 8).T
    model, sequences = Model(start, move, emit), [np.array(x) for x in ([0], [3, 3, 1, 4], [2, 0, 1])]
    expected, logs = np.zeros((5 + 8 + 1, 8)), []
    for own in sequences:
        paths = {}
        for path in itertools.product(range(8), repeat=len(own)):
            paths[path] = start[path[0]] * math.prod(move[a, b] for a, b in itertools.pairwise(path)) * math.prod(emit[w, k] for w, k in zip(own, path))
        total = sum(paths.values())
        logs.append(math.log10(total))
        for path, p in paths.items():
            np.add.at(expected, (own, list(path)), p / total)
            np.add.at(expected, ([5 + a for a in path[:-1]], list(path[1:])), p / total)
            expected[13, path[0]] += p / total
    assert likelihoods(model, sequences) == pytest.approx(logs)
    assert expected_counts(model, sequences) == pytest.approx(expected, abs=1e-5)


def test_packed_arrays_come_back():
    for values in (np.arange(1000, dtype=np.uint32) ** 2, np.array([-5, 1 << 40]), np.array([], np.int64), np.array([7], np.uint8)):
        assert (unpacked(packed(values), values.dtype) == values).all()
    counts = np.array([[0.0, 1e-9], [0.3, 12345678.9]])
    assert unpacked(packed_counts(counts), np.float32) == pytest.approx(counts.ravel(), rel=3e-4)


def test_language_model_learns_which_rare_words_go_together(spark):
    """Made-up texts: of 180,000 words, each of 20 rare ones occurs eight times, in texts of one of two kinds."""
    kinds = [[f"{kind}{i}" for i in range(10)] for kind in ("left", "right")]
    text = lambda words: " ".join(f"{w} " + "the " * 1100 for w in words)
    rows = [(i, text(kinds[i % 2][i // 2 % 2 * 5:][:5]), False) for i in range(32)]
    rows += [(100, text(kinds[0][:4]), True), (101, text(kinds[0][:2] + kinds[1][:2]), True)]
    found = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), "out").collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 0.5


def test_quality_measures_and_bound(spark, docs, odd, empty):
    for row in measure_documents(docs).collect():
        text = plain(docs)[row["doc_id"]]
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (row["n_symbols"], row["n_dup_lines"]) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
    exact = lambda n: max((k for k in range(min(n, 60)) if sum(math.comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1)) <= 0.01), default=-1)
    for row in spark.range(0, 1000, 97).select("id", most_rejections(F.col("id"), 0.02, F.lit(0.01)).alias("most")).collect():
        assert row["most"] == exact(row["id"])
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    assert judge_quality(odd, labels).count() == odd.count()
    assert judge_quality(empty, labels).count() == 0


def test_quality_cutoffs_keep_good_documents(spark):
    """Made-up texts: every tenth is full of symbols and labelled bad."""
    rows = [(i, " ".join(w + "#" * 3 * (i % 10 == 0) for w in sentence(i, 60)), "en", int(i % 10 != 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs.drop("quality"), docs).collect()}
    assert all(kept[i] == bool(good) for i, _, _, good in rows)


def test_languages_on_held_out_texts(spark, odd, empty):
    """Made-up words with endings that lean to each language."""
    ends = {"en": ["ing", "the", "tion"], "de": ["ung", "sch", "keit"], "fr": ["eaux", "elle", "ment"], "es": ["ado", "ión", "que"]}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abcdefg") + rng.choice(ends[lang]) for _ in range(40)), lang) for i, lang in enumerate(list(ends) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 160"))
    judged = identify_language(docs, model).select("row.*", "lang_pred", "score").where("doc_id >= 160").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) / len(judged) > 0.97
    rows = identify_language(odd, model).select("row.*", "lang_pred", "score").collect()
    assert len(rows) == odd.count()
    assert all((r["lang_pred"] == UNKNOWN) == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["score"] <= 1 for r in rows)
    assert identify_language(docs.limit(3), fit_languages(empty)).select("lang_pred").distinct().collect()[0][0] == UNKNOWN


def test_languages_of_long_texts_only(spark):
    """Made-up words; every German text is as long as a book's chapter."""
    text = lambda i, ends, words: " ".join(random.Random(i * words + k).choice("abcdefg") + ends[k % 3] for k in range(words))
    rows = [(i, text(i, ["ing", "the", "tion"], 40), "en") for i in range(40)]
    rows += [(i, text(i, ["ung", "sch", "keit"], 5000), "de") for i in range(40, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert docs.where("lang = 'de' AND length(text) <= 20000").count() == 0
    judged = identify_language(docs, fit_languages(docs)).select("row.lang", "lang_pred").collect()
    assert all(r["lang"] == r["lang_pred"] for r in judged)


def test_language_sample_is_bounded_without_ids(spark):
    """Made-up texts: half of the rows have no id, and one row occurs 300 times."""
    rows = [(None if i % 2 else i, " ".join(sentence(i, 9)), ["en", "de"][i // 2 % 2]) for i in range(2000)] + [(7, "again", "en")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chosen = chosen_texts(docs, {"en": 1300, "de": 1000}, 100).collect()
    assert all(50 < sum(r["lang"] == lang for r in chosen) <= 100 for lang in ("en", "de"))
    assert {r["doc_id"] is None for r in chosen} == {True, False}


def test_pipeline_keeps_documents_when_no_language_is_known(spark, docs):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified(spark, unlabelled, "").count() == docs.count()


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "HTTPS://EXAMPLE.NET/de/", "http://example.com/de/x?y", "http://notexample.com/de/x", "http://x.org/fr/",
            "http://x.org/frx", "http://net", "http://net/?q=/en/", "no url", None, "", "a://b://c/d", "http://example.net#/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    expected = ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, "net/", None, None, None, None, None]
    for most in (200_000, 1):  # one trie, and one for each rule
        rows = judge_urls(pages, rules, most=most).orderBy("page_id").collect()
        assert [r["rule"] for r in rows] == expected
        assert [r["verdict"] == "block" for r in rows] == [r in ("net/", "example.com/de/") for r in expected]
    assert (rows[11]["host"], rows[11]["path"], rows[8]["host"]) == ("b:", "//c/d", "")


def test_pipeline_stages(spark, odd, empty):
    import corpus_pipeline

    for docs in (odd, empty):
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
        docs = staged(docs, "test-stage")
        for name, stage in corpus_pipeline.STAGES:
            columns, before = docs.columns, docs.count()
            docs = staged(stage(spark, docs, ""), "test-stage")
            if name != "packing":
                assert docs.columns == columns and docs.count() <= before
