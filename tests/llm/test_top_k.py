"""Tests comparing the top-k threshold algorithm with brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.top_k import SortedLists, quantize, top_k_inner_products
from stallbook.sources.frames import create_small_dataframe
from tests.llm.texts import with_conflicting_columns
from tests.support import explain_plan, collect_sorted


def make_vectors(spark, rows):
    return create_small_dataframe(
        spark,
        [{"vec_id": i, "vector": v} for i, v in rows],
        "vec_id long, vector array<long>",
    )


def brute_force_top_k(
    query: list[int], candidates: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(x * y for x, y in zip(query, vector))
        for vec_id, vector in candidates.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.data(),
    st.integers(1, 4),
    st.integers(1, 6),
    st.sampled_from([2, 100, 2**12, 2**27, 2**32, 2**62]),
)
def test_search_is_exact_with_ties_negatives_and_large_values(data, dim, k, max_abs):
    vector_strategy = st.lists(
        st.integers(-max_abs, max_abs), min_size=dim, max_size=dim
    )
    query = data.draw(vector_strategy)
    rows = data.draw(st.lists(vector_strategy, max_size=60))
    index = SortedLists(np.array(rows, np.int64).reshape(-1, dim))
    result = index.search(np.array(query), k, np.arange(len(rows)) == 0)
    assert list(zip(result.rows, result.scores)) == brute_force_top_k(
        query, dict(list(enumerate(rows))[1:]), k
    )


@pytest.mark.parametrize("bits", [24, 53, 63])
def test_adjacent_scores_stay_distinct_at_dtype_precision_limits(bits):
    half_limit = 1 << (bits - 1)
    for value in (half_limit - 2, half_limit):
        index = SortedLists(np.array([[value, value], [value, value + 1]]))
        result = index.search(np.array([1, 1]), 2, np.zeros(2, bool))
        assert list(zip(result.rows, result.scores)) == [
            (1, 2 * value + 1),
            (0, 2 * value),
        ]


def test_threshold_terminates_search_early():
    index = SortedLists(
        np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    )
    assert (
        index.search(np.array([50, -20, 70]), 5, np.zeros(20_000, bool)).scored < 2500
    )


def test_blockwise_search_matches_brute_force(spark):
    rows = dict(
        enumerate(
            np.random.default_rng(0).integers(-3, 4, (300, 4)).tolist()
            + [[3, 3, 3, 3]] * 100
        )
    )
    vectors_df = make_vectors(spark, rows.items())
    result_df = top_k_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        candidate_block=500,
        query_block=64,
    )
    assert collect_sorted(result_df) == [
        (query_id, rank, *neighbor)
        for query_id in range(0, 400, 10)
        for rank, neighbor in enumerate(
            brute_force_top_k(
                rows[query_id], {i: rows[i] for i in rows if i != query_id}, 5
            ),
            1,
        )
    ]


def test_plan_has_one_shuffle_per_side_and_one_task_per_block_pair(spark):
    vectors_df = make_vectors(spark, [(i, [i]) for i in range(60)])
    plan = explain_plan(
        top_k_inner_products(
            vectors_df, vectors_df, 1, candidate_block=20, query_block=30
        )
    )
    shuffles = [
        line
        for line in plan.partition("FlatMapCoGroups")[2].splitlines()
        if "Exchange" in line
    ]
    assert len(shuffles) == 2 and all(
        "passthrough" in line and ", 6)" in line for line in shuffles
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    rows = [
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in enumerate(embeddings)
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    assert collect_sorted(quantize(embeddings_df, 256)) == [(0, [128, -1]), (1, [])]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [1, 1, 7]),
    ]
    vectors_df = with_conflicting_columns(make_vectors(spark, rows))
    queries_df = vectors_df.where("vec_id IN (1, 4, 5)")
    assert collect_sorted(top_k_inner_products(queries_df, vectors_df, 5)) == [
        (1, 1, 2, 3),
        (1, 2, 6, 3),
        (1, 3, 3, 0),
    ]
    assert collect_sorted(
        top_k_inner_products(queries_df, vectors_df, 1, exclude_own_id=False)
    ) == [(1, 1, 1, 5)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors(spark, [(1, [1])])
    empty_df = make_vectors(spark, [])
    assert (
        top_k_inner_products(vectors_df, empty_df, 5).count()
        == top_k_inner_products(empty_df, vectors_df, 5).count()
        == 0
    )
