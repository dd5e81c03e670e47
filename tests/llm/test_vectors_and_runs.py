"""Clustering, neighbour search and run detection against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerflow.llm.centroids import LARGEST, cluster_vectors
from offerflow.llm.jobs import run_digests
from offerflow.llm.neighbours import nearest_neighbours
from offerflow.llm.periodic_runs import read_texts, repeated_runs

VECTORS = "vec_id long, embedding array<float>, cluster string, row string, score string, label int"
DOCS = "doc_id long, text string, runs string, start string, longest string"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, "c", "r", "s", 1) for i, v in rows], VECTORS).repartition(3)


def odd_rows(width: int) -> list:
    """Vectors that take no part."""
    good = [0.5] * width
    return [(90001, None), (90002, []), (90003, good[1:] + [None]), (90004, good[1:] + [float("nan")]), (90005, good[1:] + [float("inf")])]


def plain_clusters(rows, k, rounds, scale, seed):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    own = np.array([np.floor(np.float32(v).astype(float) * scale) for _, v in rows]).astype(int)
    centres = own[:k].copy()
    for turn in range(rounds + 1):
        apart = ((own[:, None] - centres) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            for j in set(nearest.tolist()):
                centres[j] = [sum(column) // len(column) for column in own[nearest == j].T.tolist()]
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, nearest, apart.min(axis=1))), centres


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [rows[5]] * 150 + [(1000 + i, rows[7][1]) for i in range(50)] + [(2000, [0.0] * 8)]
    found = cluster_vectors(vector_table(spark, rows + odd_rows(8)), k=5, rounds=3, dims=8, scale=16).collect()
    expected, centres = plain_clusters(rows, 5, 3, 16, 1)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    inertia = defaultdict(int)
    for _, c, d in expected:
        inertia[c] += d
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster].tolist())).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    assert cluster_vectors(vector_table(spark, []), dims=8).collect() == []
    assert cluster_vectors(vector_table(spark, odd_rows(8)), dims=8).collect() == []
    two = cluster_vectors(vector_table(spark, [(1, [0.5] * 8), (2, [-0.5] * 8)]), dims=8).collect()
    assert sorted(r.cluster for r in two) == [0, 1] and {r.inertia for r in two} == {0}
    with pytest.raises(Exception, match="smaller scale"):
        cluster_vectors(vector_table(spark, [(1, [float(LARGEST)] * 8)]), dims=8).collect()


def exact_neighbours(rows, queries, k):
    """(id, product) of every other row for each query row, nearest first."""
    found = {}
    for at in queries:
        products = [(-float(np.dot(np.float64(v), np.float64(rows[at][1]))), i) for n, (i, v) in enumerate(rows) if n != at]
        found[at] = sorted(products)[:k]
    return found


def test_neighbours_reach_their_recall_over_many_shards(spark):
    """Tight groups, vectors of very different length, and a vector that a third of all rows share."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    own = centres[rng.integers(0, 30, 4000)] + 0.3 * rng.normal(size=(4000, 16))
    own *= rng.uniform(0.2, 3, size=(4000, 1))
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(own)] + [(5000 + i, np.float32(own[1]).tolist()) for i in range(2000)]
    found = defaultdict(list)
    for r in nearest_neighbours(vector_table(spark, rows + odd_rows(16) + [(None, [1.0] * 16), (0, [0.0] * 16)]), F.expr("vec_id % 50 = 0"), k=20, shard_rows=1500).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    queries = [n for n, (i, _) in enumerate(rows) if i % 50 == 0]
    exact = exact_neighbours(rows, queries, 20)
    assert set(found) == {rows[n][0] for n in queries}
    shared = 0
    for n in queries:
        got = sorted(found[rows[n][0]])
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        for _, i, s in got:
            assert s == pytest.approx(float(np.dot(np.float64(dict(rows)[i]), np.float64(rows[n][1]))), rel=1e-12)
        shared += len({i for _, i, _ in got} & {i for _, i in exact[n]})
    assert shared / (20 * len(queries)) >= 0.9


def test_neighbours_of_few_vectors_are_all_of_them(spark):
    rows = [(i, [1.0 + i % 3, float(i % 2)]) for i in range(12)] + [(0, [5.0, 5.0])]
    found = nearest_neighbours(vector_table(spark, rows + [(40, [1.0, 2.0, 3.0])] + odd_rows(2)), F.expr("vec_id % 4 = 0")).collect()
    by_query = defaultdict(list)
    for r in found:
        by_query[r.query_id].append(r)
    assert {q: len(own) for q, own in by_query.items()} == {0: 24, 4: 12, 8: 12}  # two rows have the id 0; 40 has another length
    assert [r.vec_id for r in sorted(by_query[4], key=lambda r: r["rank"])] == [i for _, i in exact_neighbours(rows, [4], 20)[4]]
    assert nearest_neighbours(vector_table(spark, []), F.expr("vec_id % 4 = 0")).collect() == []


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if length >= max(6, 4 * q) and not any(words[i:i + length - p] == words[i + p:i + length] for p in range(1, q)):
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def phrases(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 13))]
        words += phrase * rng.randint(1, 9) + phrase[:rng.randint(0, len(phrase))]
    return words


def test_runs_equal_all_periods_tried():
    rng = random.Random(7)
    for _ in range(150):
        texts = [phrases(rng) for _ in range(rng.randint(1, 12))]
        for i, runs in read_texts([[w.encode() for w in text] for text in texts]):
            assert [(a, b - a, q) for a, b, q in runs.tolist()] == plain_runs(texts[i])


def test_run_results_of_odd_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t ", "one", "a " * 6, "a " * 5, "é é " * 7, "x y " * 40_000 + "z", "a\x00 " * 8, "ä b\x0bä\rb " * 4 + "end\n"]
    texts += [" ".join(phrases(rng)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "r", "s", "l") for i, t in enumerate(texts)] + [(4, texts[4], "r", "s", "l"), (None, "b " * 9, "r", "s", "l")], DOCS)
    rows = repeated_runs(docs).select("doc_id", "text", "runs", "longest", "collapsed").collect()
    assert len(rows) == len(texts) + 2
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for r in rows:
        words = [w.decode() for w in (r.text or "").encode().split()]
        expected = plain_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        assert [(x.start, x.length, x.period) for x in r.runs] == expected
        dropped = {i for a, n, q in expected for i in range(a + q, a + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (tuple(r.longest) if r.longest else None) == best
        own = digests[r.doc_id]
        assert (own.n_runs, own.exponent_milli) == (len(expected), 1000 * best[1] // best[2] if best else None)
        assert own.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in expected).encode()).hexdigest()
    assert repeated_runs(spark.createDataFrame([], DOCS)).collect() == []
