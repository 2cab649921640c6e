"""Exact top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.llm.vector_search import search_top_k


def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 9, (900, 6))
    vectors[100:160] = vectors[0]  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (1000, None), (1001, [5, 5]), (1002, [1, 2])]
    got = search_top_k(spark.createDataFrame(rows, "id long, vector array<long>").repartition(5), F.col("id") % 7 == 0, k=4)
    found = {}
    for r in got.collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    for q in range(0, 900, 7):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:4]
        assert found[q] == {n + 1: (i, scores[i]) for n, i in enumerate(order)}
    assert found[1001] == {1: (1002, 15)}  # only vectors of the same length meet


def test_no_vectors(spark):
    assert search_top_k(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 180)}}
