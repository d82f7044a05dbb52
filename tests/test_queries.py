"""Test each query against its reference SQL in DuckDB, across several datasets and execution strategies."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from stallbook.cli import QUERIES
from stallbook.crosscheck import has_sql, get_sql
from tests.support import as_if_large, assert_matches_sql

# Surrogate keys generated by jobs are arbitrary, so the reference SQL omits them.
GENERATED_IDS = {"id", "order_id", "craftsman_id", "customer_id", "product_id"}


@pytest.fixture(scope="module", params=["sample", "odd rows, as if large", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, samples, odd_dir, empty_dir) -> str:
    return {"sample": f"{samples}/sf0.001", "empty": empty_dir}.get(kind, odd_dir)


@pytest.fixture(scope="module")
def results(request, spark, kind, data_dir) -> dict[Callable, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with as_if_large(spark) if "large" in kind else nullcontext(), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            case["query"]: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), case["query"]
            )
            for case in selected_cases
            if case["kind"] == kind
        }


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query(query, kind, data_dir, results):
    actual = results[query].result()
    if has_sql(query):
        expected = assert_matches_sql(actual, data_dir, get_sql(query))
        assert set(actual.column_names) - set(expected.column_names) <= GENERATED_IDS
    if "odd" in kind:
        assert actual.num_rows > 0
