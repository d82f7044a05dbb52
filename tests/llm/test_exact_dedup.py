"""Tests for exact deduplication within and across batches."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow.parquet as pq

from stallbook.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.texts import LONG_TEXT, make_documents, edge_case_documents
from tests.support import explain_plan, collect_sorted

VERDICT = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, large):
    texts = {
        1: "ab",
        2: "a b",
        3: "a\x0bb",
        4: "A b",
        5: "a\u00a0b",
        6: "éé",
        7: "é  é",
    }
    groups_df = exact_duplicate_groups(make_documents(spark, texts))
    assert collect_sorted(groups_df, *VERDICT) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert collect_sorted(groups_df.where("doc_id = 7"), "text_sha256") == [
        (sha256("éé".encode()).hexdigest(),)
    ]


def test_reopened_index_deduplicates_across_batches_idempotently(spark, tmp_path):
    index_path = f"{tmp_path}/it's an index"
    initial_index = DigestIndex(spark, index_path, buckets=3)
    exact_duplicate_groups(
        make_documents(spark, {10: "old", 11: "older"}), initial_index
    )
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, index_path)
    batch_df = make_documents(spark, {1: "o l d", 2: "new", 3: "new"})
    assert collect_sorted(
        exact_duplicate_groups(batch_df, index), "doc_id", "keep_id"
    ) == [(1, 10), (2, 2), (3, 2)]
    assert collect_sorted(drop_exact_duplicates(batch_df, index), "doc_id") == [(2,)]
    assert index.buckets == 3 and collect_sorted(index.entries(), "keep_id") == [
        (2,),
        (10,),
        (11,),
    ]


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    exact_duplicate_groups(
        make_documents(spark, {doc_id: str(doc_id) for doc_id in range(200)}), index
    )
    digests = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests) == 3 and all(bucket == sorted(bucket) for bucket in digests)

    plan = explain_plan(
        index.unseen(
            spark.range(5).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert re.search("SortMergeJoin .*LeftAnti", plan) and plan.count("Exchange") == 1


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, tmp_path
):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start_id in (0, 100):
        exact_duplicate_groups(
            make_documents(
                spark,
                {doc_id: str(doc_id) for doc_id in range(start_id, start_id + 100)},
            ),
            index,
        )
    for num_buckets in (2, 5):
        index.compacted(f"{tmp_path}/{num_buckets}", num_buckets)
        compacted_index = index.compacted(f"{tmp_path}/{num_buckets}", num_buckets)
        digests = [
            pq.read_table(file)["digest"].to_pylist()
            for file in tmp_path.glob(f"{num_buckets}/*.parquet")
        ]
        assert len(digests) == num_buckets and all(
            bucket == sorted(bucket) for bucket in digests
        )
        assert collect_sorted(compacted_index.entries()) == collect_sorted(
            index.entries()
        )
    groups_df = exact_duplicate_groups(
        make_documents(spark, {500: "1 5 0", 501: "new"}), compacted_index
    )
    assert collect_sorted(groups_df, "doc_id", "keep_id") == [(500, 150), (501, 501)]


def test_close_keeps_index_files_and_single_batch_leaks_no_catalog_tables(
    spark, tmp_path
):
    tables_before = spark.catalog.listTables()
    docs = make_documents(spark, {1: "a", 2: "a"})
    index = DigestIndex(spark, str(tmp_path))
    assert collect_sorted(exact_duplicate_groups(docs)) == collect_sorted(
        exact_duplicate_groups(docs, index)
    )
    index.close()
    assert spark.catalog.listTables() == tables_before
    assert collect_sorted(
        DigestIndex.existing(spark, str(tmp_path)).entries(), "keep_id"
    ) == [(1,)]


def test_edge_case_rows(spark):
    groups_df = exact_duplicate_groups(edge_case_documents(spark))
    assert collect_sorted(groups_df, *VERDICT) == [
        (None, None, 1, True),
        (-8, -8, 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 2, True),
        (7, 7, 2, True),
    ]
    full_text_digest = sha256(LONG_TEXT.replace(" ", "").encode()).hexdigest()
    assert collect_sorted(groups_df.where("doc_id = 4"), "text_sha256") == [
        (full_text_digest,)
    ]


def test_empty_input(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).count() == 0
