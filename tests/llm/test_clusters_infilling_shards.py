"""Clusters of vectors, fill-in-the-middle examples and shards, against plain Python.

All texts and vectors are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.clustering import cluster_vectors
from tidemark.llm.infilling import infill_examples, restored_text
from tidemark.llm.sharding import shard_documents
from tidemark.llm.wavelet import WaveletMatrix

VECTORS = "vec_id long, embedding array<float>, cluster string"
TEXTS = "doc_id long, text string, shard string, row long, place0 int"


def vectors(n: int) -> list[tuple]:
    pick = random.Random(5)
    centres = [[pick.uniform(-1, 1) for _ in range(4)] for _ in range(3)]
    rows = [(i, [c + pick.gauss(0, 0.3) for c in centres[i % 3]], "x") for i in range(n)]
    return [*rows, *rows[:9], *[(1000 + i, rows[0][1], "x") for i in range(n // 2)]]


def plain_clusters(found: list[tuple], first: list[int], rounds: int) -> tuple[list[int], list[int]]:
    points = [[int(np.floor(np.float64(np.float32(x)) * 100)) for x in v] for _, v, _ in found]
    centroids = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if groups[i] else c for i, c in enumerate(centroids)]
    return [nearest(p) for p in points], centroids


def test_clusters_equal_plain_k_means(spark):
    rows = vectors(200)
    odd = [(1, None, "x"), (2, [1.0], "x"), (3, [1.0, None, 1.0, 1.0], "x"), (4, [float("nan")] * 4, "x"), (5, [float("inf")] * 4, "x")]
    df = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    ranked = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).digest())[:5]
    for rounds in (0, 1, 7):
        expected, centroids = plain_clusters(rows, ranked, rounds)
        out = cluster_vectors(df, k=5, rounds=rounds, dimensions=4, scale=100).collect()
        assert Counter((r.vec_id, r.distance, r.cluster) for r in out) == Counter((row[0], *found) for row, found in zip(rows, expected))
        assert all(r.centroid == centroids[r.cluster] for r in out)
        assert {r.inertia for r in out} == {sum(d for d, _ in expected)}
        assert sum({r.cluster: r.cluster_inertia for r in out}.values()) == out[0].inertia


def test_clusters_of_few_or_huge_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    out = cluster_vectors(spark.createDataFrame([(None, [1e30, -1e30], "x"), (2, [0.0, 0.0], "x")], VECTORS), dimensions=2).collect()
    assert sorted((r.vec_id is None, r.distance) for r in out) == [(False, 0), (True, 0)]


def test_ranks_count_symbols():
    pick = np.random.default_rng(3)
    symbols = pick.integers(0, 5, 1000).astype(np.uint8)
    ends = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    matrix = WaveletMatrix(symbols)
    for symbol in range(5):
        assert matrix.rank(symbol, ends).tolist() == [int((symbols[:e] == symbol).sum()) for e in ends]


def texts() -> list[str | None]:
    pick = random.Random(9)
    made = ["".join(pick.choice("ab é€😀\n\t") for _ in range(pick.randint(0, 60))) for _ in range(300)]
    return [None, "", "a", "é", "has <S> mark", "<", "ends with <S", "x" * 2_000_000 + "é", *made]


@pytest.mark.parametrize("unit,starts", [("char", r"(?s)."), ("word", r"\S+"), ("line", r"\n")])
def test_examples_are_cut_at_units_and_can_be_undone(spark, unit, starts):
    df = spark.createDataFrame([(i % 290, t, "x", 1, 1) for i, t in enumerate(texts())], TEXTS).withColumn("row", F.monotonically_increasing_id())
    out = infill_examples(df, id="row", unit=unit).withColumn("restored", restored_text("output", "form"))
    found = {r.row: r for r in out.collect()}
    forms = Counter()
    for r in df.collect():
        text, made = r.text or "", found[r.row]
        forms[made.form] += 1
        assert made.restored == text and made.n == len(re.findall(starts, text))
        if made.form == "plain":
            assert made.output == text and made.prefix_units is None
            continue
        cuts = [m.start() for m in re.finditer(starts, text)] + [len(text)]
        a, b = cuts[made.prefix_units], cuts[made.prefix_units + made.middle_units]
        assert made.output.endswith(f"<M>{text[a:b]}") and len(made.output) == len(text) + 9
        assert f"<P>{text[:a]}" in made.output and f"<S>{text[b:]}" in made.output
    assert forms["psm"] > forms["spm"] > 10 < forms["plain"]


def test_examples_of_an_empty_table(spark):
    assert infill_examples(spark.createDataFrame([], TEXTS)).collect() == []


def test_shards_are_equal_and_keep_copies_together(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("abcdeé\n") for _ in range(pick.randint(20, 90))) for _ in range(3000)]
    copies = [words[i] for i in range(50) for _ in range(4)] + ["copied very often " * 3] * 1500
    rows = [(i if i % 100 else None, t, "x", i, 7) for i, t in enumerate([None, "", *words, *copies])]
    df = spark.createDataFrame(rows, TEXTS).repartition(5)
    out = shard_documents(df, shards=7).collect()
    assert Counter((r.doc_id, r.text, r.row, r.place0) for r in out) == Counter((r[0], r[1], r[3], r[4]) for r in rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        assert r.size == len((r.text or "").encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    mean = sum(sizes.values()) / 7
    assert sorted(sizes) == list(range(7)) and all(abs(s - mean) < 0.03 * mean for s in sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sum(len(found) > 1 for found in homes.values()) <= 6
    again = shard_documents(df.repartition(2), shards=7).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in again} == {(r.doc_id, r.text, r.shard, r.slot) for r in out}


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_of_few_rows(spark, shards):
    assert shard_documents(spark.createDataFrame([], TEXTS), shards=shards).collect() == []
    out = shard_documents(spark.createDataFrame([(1, "same", "x", 1, 1)] * 3, TEXTS), shards=shards).collect()
    assert len({r.shard for r in out}) == 1 and sorted(r.slot for r in out) == [0, 1, 2]
