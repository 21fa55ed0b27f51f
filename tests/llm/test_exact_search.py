"""Exact search against a full scan; all vectors are made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from crawlnote.llm.exact_search import build_lists, fixed_point, threshold_search, top_products

VECTORS = "vec_id long, embedding array<float>, vector string, size int"  # two columns that the search uses as names


def full_scan(rows, queries, k):
    usable = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in e)) for i, e, *_ in rows
              if i is not None and e and all(x is not None and math.isfinite(x) for x in e)}
    out = []
    for q, a in sorted(usable):
        if q in queries:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def found(frame, queries, k, shard_rows):
    vectors = fixed_point(frame)
    rows = top_products(build_lists(vectors, k + 1, shard_rows), vectors.filter(F.col("vec_id").isin(queries)), k)
    return sorted(map(tuple, rows.collect()))


def test_same_results_as_a_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist(), "x", 1) for i in range(300)]  # rounded, so that scores tie
    rows += [(i, rows[7][1], None, None) for i in range(300, 340)]  # a group of copies
    rows += [(400, None, "", 0), (401, [], "", 0), (402, [None] * 6, "", 0), (403, [float("nan")] * 6, "", 0), (404, [float("inf")] + [0.0] * 5, "", 0),
             (405, [0.0] * 6, "", 0), (406, [0.5, 0.5], "", 0), (407, [0.5, -0.5], "", 0), (None, [0.1] * 6, "", 0), rows[5], rows[5]]
    queries = [0, 5, 7, 310, 339, 400, 403, 405, 406]
    frame = spark.createDataFrame(rows, VECTORS)
    for shard_rows in (50, 10_000):
        assert found(frame, queries, 5, shard_rows) == full_scan(rows, queries, 5)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], "", 0), (2, [-1.0, 0.25], "", 0)]
    frame = spark.createDataFrame(rows, VECTORS)
    assert found(frame, [1, 2], 5, 10) == full_scan(rows, [1, 2], 5) == [(1, 1, 2, -32768), (2, 1, 1, -32768)]
    assert found(frame.limit(0), [1], 5, 10) == []


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0**20 + i, 2.0**20 - i, 1.0], "", 0) for i in range(20)]
    assert found(spark.createDataFrame(rows, VECTORS), [3], 5, 10) == full_scan(rows, [3], 5)


def test_search_stops_at_its_bound():
    values = np.zeros((1000, 2))
    values[:, 0] = np.arange(1000)
    lists = np.argsort(-values, axis=0, kind="stable").T
    lists[:, 500:] = -10**9  # reading this half would fail
    best, scores = threshold_search(values, lists, np.array([2.0, 0.0]), 3)
    assert best.tolist() == [999, 998, 997] and scores.tolist() == [1998, 1996, 1994]
