from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import create_df, collect_sorted_rows
from tidebook.llm.top_k import find_top_k_candidates, quantize, top_inner_products


def reference_top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        scored = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id not in (query_id, None) and vector is not None
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize(("spread", "k"), [(1, 5), (100_000, 5), (10**9, 3), (40, 500)])
def test_top_k_matches_brute_force(spark, spread, k):
    rng = Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(150)]
    rows = list(enumerate([[], [0] * 6, [spread], *[vectors[0]] * 70, *vectors]))
    candidates = [*rows, rows[100], (None, vectors[1]), (999, None)]
    queries = rows[:4] + rows[80::20]
    queries_df, candidates_df = (
        create_df(spark, "vec_id long, vector array<long>", data)
        for data in (queries * 2, candidates)
    )
    top_k_df = top_inner_products(
        queries_df,
        candidates_df.withColumn("score", lit("x")),
        k,
        query_block=9,
        candidate_block=60,
    )
    assert collect_sorted_rows(top_k_df) == reference_top_k(queries, candidates, k)


def test_scores_are_clamped_to_long_range(spark):
    rows = [(0, [2**62]), (1, [-(2**63)]), (2, [8]), (3, [1])]
    vectors_df = create_df(spark, "vec_id long, vector array<long>", rows)
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 3)
    ) == reference_top_k(rows, rows, 3)


def test_search_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(0).integers(-3, 4, (800, 8))
    vectors[[5, 50]] = 100
    ((_, rows, depth),) = find_top_k_candidates(
        np.ones((1, 8), np.int64), np.array([-1]), vectors, np.arange(800), k=2
    )
    assert (rows.tolist(), depth) == ([5, 50], 100)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = create_df(spark, "vec_id long, embedding array<float>", enumerate(vectors))
    result = collect_sorted_rows(df.select("vec_id", quantize(col("embedding"), 64)))
    assert [vector for _, vector in result] == [[32, -1, 0], [], None, None, None, None]
