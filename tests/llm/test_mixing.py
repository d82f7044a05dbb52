"""Tests for source mixing: target sizes, sampling rates and copy counts."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from stallbook.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.texts import make_documents, edge_case_documents
from tests.support import collect_sorted

CYCLIC_WEIGHTS_RECIPE = MixtureConfig(round_robin_weights([5, 2, 1]))


def reference_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - 3 * sum(sizes[source] for source in capped)
        remaining_weight = sum(weights) - sum(weights[source] for source in capped)
        targets = [
            (
                3 * size
                if i in capped
                else remaining_budget * weights[i] / remaining_weight
            )
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


def test_targets_match_hand_computed_values(spark):
    # Code point order: B, a, é, null. B and null are capped at 3x their size; a and é split the remaining 91 words 2:1.
    sizes = {"a": 47, "B": 1, None: 2, "é": 50}
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(
        collect_sorted(plan_mixture(docs, CYCLIC_WEIGHTS_RECIPE), "source", "target")
    )
    assert targets == pytest.approx({"B": 3, None: 6, "a": 91 * 2 / 3, "é": 91 / 3})


def test_targets_for_many_sources_match_iterative_redistribution(spark, large):
    rng = random.Random(0)
    sizes = [int(rng.paretovariate(0.9)) - 1 for _ in range(90)]
    docs = make_documents(
        spark,
        [(doc_id, "w " * size, f"s{doc_id:02}") for doc_id, size in enumerate(sizes)],
    )
    actual = [
        target
        for _, target in collect_sorted(
            plan_mixture(docs, CYCLIC_WEIGHTS_RECIPE), "source", "target"
        )
    ]
    assert actual == pytest.approx(reference_targets(sizes, [5, 2, 1] * 30))


def test_copy_counts_use_reproducible_stochastic_rounding(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, "one two", "web" if doc_id % 4 else "books")
            for doc_id in range(4000)
        ],
    )
    config = MixtureConfig(weights_by_name({"books": 3, "web": 2}))
    plan_df = plan_mixture(docs, config)
    assert set(collect_sorted(plan_df, "source", "copies")) == {
        ("books", 2),
        ("books", 3),
        ("web", 0),
        ("web", 1),
    }
    sampled_sizes = dict(collect_sorted(plan_df.groupBy("source").sum("taken")))
    assert sampled_sizes == pytest.approx({"books": 4800, "web": 3200}, rel=0.05)

    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted(
            mix_sources(docs.repartition(7), config), "doc_id"
        )
    )
    assert copy_counts == Counter(dict(collect_sorted(plan_df, "doc_id", "copies")))


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark, large):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), f"s{doc_id % 12}")
        for doc_id in range(600)
    ]

    def compute_relative_errors(config: MixtureConfig) -> list[float]:
        totals_df = (
            plan_mixture(make_documents(spark, rows), config)
            .groupBy("source", "target")
            .sum("taken")
        )
        return [
            abs(sampled_size / target - 1)
            for _, target, sampled_size in collect_sorted(totals_df)
        ]

    single_try_errors = compute_relative_errors(replace(CYCLIC_WEIGHTS_RECIPE, tries=1))
    best_errors = compute_relative_errors(CYCLIC_WEIGHTS_RECIPE)
    assert all(best <= first for best, first in zip(best_errors, single_try_errors))
    assert max(best_errors) < 0.05 and max(single_try_errors) > 0.15


@pytest.mark.parametrize("fault", [{"tries": 0}, {"budget": -1}, {"max_repeats": -1}])
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError, match="A mix needs"):
        replace(CYCLIC_WEIGHTS_RECIPE, **fault)


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = make_documents(
        spark, [(None, f"word {i}", "web" if i % 4 else "books") for i in range(4000)]
    )
    config = MixtureConfig(weights_by_name({"books": 3, "web": 2}))
    copy_counts = dict(
        collect_sorted(plan_mixture(docs, config).groupBy("source").sum("copies"))
    )
    assert copy_counts == pytest.approx({"books": 2400, "web": 1600}, rel=0.05)
    assert (
        dict(collect_sorted(mix_sources(docs, config).groupBy("source").count()))
        == copy_counts
    )


def test_mixture_stays_under_budget_when_sources_are_too_small(spark):
    docs = make_documents(spark, [(1, "w", None), (2, "w " * 99, "unwanted")])
    assert (
        collect_sorted(
            mix_sources(docs, MixtureConfig(weights_by_name({None: 1}))), "doc_id"
        )
        == [(1,)] * 3
    )


def test_edge_case_rows(spark):
    plan_df = plan_mixture(edge_case_documents(spark), CYCLIC_WEIGHTS_RECIPE)
    assert [size for _, size in collect_sorted(plan_df, "doc_id", "size")] == [
        120,
        4,
        0,
        0,
        0,
        300_000,
        120,
        120,
        120,
        120,
    ]
    assert (
        collect_sorted(plan_df.where("source = 'a'"), "target", "copies")
        == [(0, 0)] * 2
    )
    assert collect_sorted(plan_df.where("source = 'c'"), "doc_id", "taken") == [
        (None, 360),
        (7, 360),
        (7, 360),
    ]


def test_empty_input(spark):
    assert plan_mixture(make_documents(spark, []), CYCLIC_WEIGHTS_RECIPE).count() == 0
