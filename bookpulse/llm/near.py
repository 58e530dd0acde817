"""Near duplicates: a similarity join on word shingles with Bayesian pruning.

Documents with equal MinHash bands meet as candidates. Of each pair the MinHash
values are compared a few at a time. The matches so far give a posterior
distribution of the similarity; once it hardly leaves a chance of reaching the
threshold the pair is dropped. What remains is verified on the shingle sets.

Documents with the same shingles are joined as one. Bands are reduced to the
smallest document of their bucket (its leader), so a pair that shares many
bands meets only once or twice; it counts under its smallest common leader.
Large groups are split into blocks, and tasks take pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import slices, staged
from bookpulse.llm.windows import BASE, MIX, Texts, U, columns, documents, powers, prefix_sums, whole_groups

# A pair with similarity 0.8 shares no band with a probability below one in a million.
BANDS, ROWS = 46, 6
# MinHash values that are compared at a time, and the chance of a similar pair below which it is dropped.
STEP, TOLERANCE = 23, 1e-6
# Documents of a group that are compared in one task, per block.
BLOCK = 1500
FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text; a shorter text is one shingle, an empty one has none."""
    all_texts = Texts(texts, words=True)
    sums, (_, down) = prefix_sums(all_texts.tokens), powers(len(all_texts.tokens) + 1)
    sets = []
    for start, stop in zip(all_texts.start.tolist(), all_texts.stop.tolist()):
        wide = min(size, stop - start)
        first = np.arange(start, stop - wide + 1 if wide else start)
        hashed = (sums[first + wide] - sums[first]) * down[first]
        hashed = (hashed ^ hashed >> U(29)) * MIX
        sets.append(np.unique(hashed ^ hashed >> U(32)))
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> U(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        least = np.minimum(least, (short[i:i + 1024, None] * FACTORS[0] + FACTORS[1]).min(axis=0))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, ROWS).astype(U)
    key = np.arange(BANDS, dtype=U)
    for row in rows.T:
        key = (key ^ row) * BASE
        key ^= key >> U(32)
    return key.view(np.int64)


def fewest_matches(threshold: float) -> list[int]:
    """For each number of compared values: the fewest matches with which a pair stays.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m matches of n is P(Binomial(n + 1, threshold) <= m).
    """
    fewest = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance = matches = 0
        while (chance := chance + comb(n + 1, matches) * threshold ** matches * (1 - threshold) ** (n + 1 - matches)) < TOLERANCE:
            matches += 1
        fewest.append(matches)
    return fewest


def similar_pairs(hashes: np.ndarray, sets: list[np.ndarray], allowed: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The allowed pairs (i < j) with a Jaccard similarity of at least ``threshold``."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begin, fewest = np.cumsum(size) - size, fewest_matches(threshold)
    left, right = [], []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(allowed[i, i + 1:])
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(fewest):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (hashes[others, part] == hashes[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                break
        else:
            own = np.zeros(ids.max() + 1, bool)
            own[ids[begin[i]:begin[i] + size[i]]] = True
            common = np.fromiter((np.count_nonzero(own[ids[begin[j]:begin[j] + size[j]]]) for j in others.tolist()), np.int64, len(others))
            # In whole numbers where the threshold is a short decimal, so that 0.8 means exactly that.
            others = others[common >= np.round(threshold * (size[i] + size[others] - common), 9)]
            left.append(np.full(len(others), i))
            right.append(others)
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for edges (node, other).

    Every round takes the least label of the neighbours and then that label's
    own label, so the number of rounds grows with the logarithm of the longest chain.
    """
    both = staged(edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "edges")
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    total = None
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        least = labels.join(near, "node").select("node", F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = staged(least.join(up, "label", "left").select("node", F.least("label", "up").alias("label")), "labels")
    return labels


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if the Jaccard similarity of their word shingles
    reaches the threshold; ``n_links`` counts the other documents linked to
    this one, copies included. Linked documents form classes, named by their
    smallest id. A document of fewer words than a shingle is one shingle. One
    without words is linked to nothing. Rows without an id have no class; a
    row that repeats an id counts as another copy.
    """
    texts = documents(docs)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            bands = [band_keys(min_hashes(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "digest", "bands"])

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            rows = batch.drop_columns(["text"]).to_pylist()
            out = []
            for row, own in zip(rows, sets):
                if hashlib.blake2b(own.tobytes(), digest_size=16).digest() == row["digest"]:
                    content = {"hashes": min_hashes(own).tobytes(), "shingles": own.tobytes()}
                    leaders = sorted({cell["leader"] for cell in row["cells"]})
                    out += ({"doc_id": row["doc_id"], "copies": row["copies"], "leaders": leaders, **cell, **content} for cell in row["cells"])
            yield from pa.Table.from_pylist(out, member).to_batches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, leader, low, high, block = columns(table, "cell", "leader", "low", "high", "block")
            order = np.lexsort((table.column("doc_id").to_numpy(), high, low, leader, cell))
            new = np.flatnonzero(np.append(True, np.any([x[order][1:] != x[order][:-1] for x in (leader, low, high)], axis=0)))
            for a, b in zip(new, np.append(new[1:], len(order))):
                rows = table.take(pa.array(order[a:b]))
                doc, once = np.unique(rows.column("doc_id").to_numpy(), return_index=True)
                if len(doc) < 2:
                    continue
                rows = rows.take(pa.array(once))
                leaders, own = rows.column("leaders").to_pylist(), int(leader[order[a]])
                smaller = {x: i for i, x in enumerate({x for some in leaders for x in some if x < own})}
                shared = np.zeros((len(doc), len(smaller) + 1), np.float32)
                for i, some in enumerate(leaders):
                    shared[i, [smaller[x] for x in some if x < own]] = 1
                allowed = shared @ shared.T == 0
                if low[order[a]] != high[order[a]]:
                    side = rows.column("block").to_numpy()
                    allowed &= side[:, None] != side
                hashes = np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint32).reshape(len(doc), -1)
                sets = [np.frombuffer(s, U) for s in rows.column("shingles").to_pylist()]
                i, j = similar_pairs(hashes, sets, allowed, threshold)
                copies = rows.column("copies").to_numpy()
                links = np.bincount(i, copies[j], len(doc)) + np.bincount(j, copies[i], len(doc))
                root = np.arange(len(doc))
                while np.any(root[i] != root[j]):  # the smallest row of each group that these links join
                    np.minimum.at(root, i, root[j])
                    np.minimum.at(root, j, root[i])
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(doc[root[some]]), pa.array(links[some].astype(np.int64))],
                                                 ["node", "other", "links"])

    member = pa.schema([("cell", pa.int64()), ("leader", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("block", pa.int32()),
                        ("doc_id", pa.int64()), ("copies", pa.int64()), ("leaders", pa.list_(pa.int64())), ("hashes", pa.binary()), ("shingles", pa.binary())])
    sketches = staged(texts.mapInArrow(sketch, "doc_id long, digest binary, bands array<long>"), "sketches")
    distinct = staged(sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min_by("bands", "doc_id").alias("bands")), "distinct")

    keys = distinct.select("first", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("first").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = staged(keys.join(leaders, "key").select("first", "leader").distinct(), "members")
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = placed.select("*", other).select("first", "leader", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cells = cells.withColumn("cell", F.xxhash64("leader", "low", "high"))
    cells = cells.groupBy("first").agg(F.collect_list(F.struct("cell", "leader", "low", "high", "block")).alias("cells"))
    wanted = cells.join(distinct.select("first", "digest", "copies"), "first").withColumnRenamed("first", "doc_id")
    candidates = texts.join(wanted, "doc_id").mapInArrow(
        fetch, "cell long, leader long, low int, high int, block int, doc_id long, copies long, leaders array<long>, hashes binary, shingles binary")
    links = staged(candidates.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node long, other long, links long"), "links")

    found = links.groupBy("node").agg(F.sum("links").alias("links")).join(components(links.select("node", "other")), "node", "left")
    known = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("label", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # A row without an id or without words has no entry of its own.
    lone = F.col("doc_id").isNull() | F.col("digest").isNull()
    joined = sketches.where(~lone).select("doc_id", "digest").join(known, "digest").select("doc_id", "class_id", "n_links")
    return joined.unionByName(sketches.where(lone).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
