"""Top-k search against the products of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from lampyris.llm.products import top_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("unit", [1.0, 1e7, 1e15])  # products of 64 bits and fewer, about 64 bits, and far more
def test_search_equals_all_products(spark, unit):
    pick = random.Random(5)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    vectors = []
    for _ in range(1500):  # made-up clusters of very different lengths
        length = pick.lognormvariate(0, 1) * unit
        vectors.append([length * (x + pick.gauss(0, 0.02)) for x in pick.choice(centres)])
    vectors += vectors[:300]  # ties
    vectors += [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6, [0.0] * 6, [unit, -unit]]
    rows = list(enumerate(vectors)) + [(0, vectors[0])] * 15  # repeated rows of a query
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA)
    found = sorted(map(tuple, top_products(table, table.where("vec_id % 50 = 0 or vec_id > 1795"), 5).collect()))

    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if usable(v)]
    expected = []
    for i, query in dict(reversed(whole)).items():
        if i % 50 == 0 or i > 1795:
            scores = [(-max(min(sum(a * b for a, b in zip(query, v)), 2**63 - 1), -(2**63)), j) for j, v in whole if j != i]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:5], 1)]
    assert found == sorted(expected)


def test_no_queries_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0], ""), (2, [2.0], "")], SCHEMA)
    assert top_products(table, table.limit(0)).collect() == []
    assert top_products(table.limit(0), table).collect() == []
    assert sorted(map(tuple, top_products(table, table).collect())) == [(1, 1, 2, 2097152), (2, 1, 1, 2097152)]
