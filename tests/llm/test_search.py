"""Test branch-and-bound top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from forecourt.llm import search
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import assert_same_rows


def brute_force_top_k(rows, is_query, k):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (row for row in valid_rows if is_query(row[0])):
        scores = (
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in valid_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def run_top_k_search(spark, rows, query_stride, k, layout=search.SearchLayout()):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    vectors = search.quantize(
        df.selectExpr("*", "0 AS vector", "0 AS row", "0 AS score").repartition(3)
    )
    return search.top_k(
        vectors.filter(f"vec_id % {query_stride} = 0"), vectors, k, layout
    )


@pytest.mark.parametrize(
    "layout", [search.SearchLayout(), search.SearchLayout(2000, stripe=25, step=3)]
)
def test_top_k_handles_ties_and_edge_case_vectors(spark, layout):
    vectors = np.random.default_rng(1).normal(scale=0.2, size=(700, 20)).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
        [],
        [0.0] * 20,
        [1.0],
        [0.5] * 30,
    ]
    rows = [
        *enumerate(vectors),
        *zip(range(1000, 2000, 5), edge_cases),
        (None, vectors[1]),
        (5, vectors[5]),
        (7, vectors[10]),
    ]
    assert_same_rows(
        run_top_k_search(spark, rows, 5, 5, layout),
        brute_force_top_k(rows, lambda vec_id: vec_id % 5 == 0, 5),
    )


def test_top_k_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(
    spark,
):
    rows = [
        (0, [2.0**22, 1 / 256]),
        (1, [2.0**22, 2 / 256]),
        (2, [2.0**22, 3 / 256]),
        (3, [-(2.0**22), -0.001]),
    ]
    for k in (2, 5):
        assert_same_rows(
            run_top_k_search(spark, rows, 1, k),
            brute_force_top_k(rows, lambda _: True, k),
        )


def test_bounds_prune_nearly_all_candidates():
    candidates = np.floor(np.random.default_rng(2).normal(scale=32, size=(64, 4000)))
    candidate_mask = np.arange(10)[:, None] != np.arange(4000)
    suffix_norms = search.remaining_norms(candidates, 8)
    lower_bounds = np.full(10, -np.inf)
    query_indices, _, _ = search.branch_and_bound(
        candidates[:, :10], candidates, suffix_norms, candidate_mask, lower_bounds, 5, 8
    )
    assert 50 <= len(query_indices) < 0.01 * candidate_mask.size
