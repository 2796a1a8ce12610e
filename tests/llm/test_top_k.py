"""Exact top-k search against a sort of all scores."""

import random

import pytest
from pyspark.sql import functions as F

from batchwise.llm import top_k
from batchwise.llm.top_k import top_inner_products, whole_components


@pytest.mark.parametrize("block", [20_000, 4])  # all queries in one block, and in several
def test_scores_match_a_sort_with_ties_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    draw = random.Random(1)
    data = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    data += [(i, data[7][1]) for i in range(300, 340)]  # equal vectors, which tie
    odd = [(400, None), (401, [0.5, None, 1.0]), (402, [float("nan")]), (403, [float("inf")]), (None, [1.0]), (420, [9.0])]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    whole = vectors.select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, top_inner_products(whole, F.col("vec_id") % 20 == 0, k=20).collect()))
    rows = {i: [int(64 * x // 1) for x in v] + [0] * (6 - len(v)) for i, v in [*data, odd[-1]]}
    want = []
    for query in (i for i in rows if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(rows[query], v, strict=True)), i) for i, v in rows.items() if i != query]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20])]
    assert found == sorted(want)


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_inner_products(none, F.col("vec_id") == 0).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(row) for row in top_inner_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
