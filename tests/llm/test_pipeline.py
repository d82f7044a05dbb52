"""Tests for the corpus pipeline, end to end and per stage on edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.texts import (
    make_documents,
    replace_words,
    edge_case_documents,
    generate_prose,
    words,
)
from tests.support import collect_sorted

# Expected edge-case IDs for every stage but the last. Excludes the long text, which source mixing may downsample.
EXPECTED_EDGE_CASE_IDS = {
    "quality_classifier": [None, 5, 6, 7, 7],
    "exact_dedup": [None, 3, 5, 7],
    "minhash_near_dedup": [None, 1, 2, 3, 5, 7],
    "source_mixing": [None] * 3 + [3] * 3 + [5] + [6] * 3 + [7] * 6,
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [(i, generate_prose(i, 200), "small" if i < 5 else "web") for i in range(60)]
    # Add low-quality documents, a duplicate with trailing whitespace, and a near duplicate.
    rows += [(100 + i, " | ".join(words(i, 90)), "small") for i in range(8)]
    rows += [
        (200, generate_prose(0, 200) + "\n", "small"),
        (201, replace_words(generate_prose(1, 200), [50]), "small"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted(
            run(spark, str(tmp_path)).where("piece = 0"), "doc_id"
        )
    )
    assert {doc_id: n for doc_id, n in copy_counts.items() if not 5 <= doc_id < 60} == {
        200: 3,
        1: 3,
        2: 3,
        3: 3,
        4: 3,
    }
    assert 35 < sum(copy_counts[doc_id] for doc_id in range(5, 60)) < 55


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_stage_preserves_columns_of_edge_case_rows(spark, name):
    docs = edge_case_documents(spark)
    result_df = dict(STAGES)[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    actual = collect_sorted(
        result_df.where("NOT doc_id <=> 4 AND NOT doc_id <=> -8"),
        "doc_id",
        "size",
        "kept",
    )
    assert actual == [
        (doc_id, "size", "kept") for doc_id in EXPECTED_EDGE_CASE_IDS[name]
    ]


def test_last_stage_packs_every_edge_case_row(spark):
    docs = edge_case_documents(spark)
    assert collect_sorted(
        STAGES[-1][1](spark, docs, "").where("piece = 0"), "doc_id"
    ) == collect_sorted(docs, "doc_id")


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
