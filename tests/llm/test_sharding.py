"""Tests for balanced-tree bin packing and for sharding by capacity or shard count."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallbook.llm import sharding
from stallbook.llm.bins import BinCapacityTree, pack_bins
from stallbook.llm.sharding import shard_by_capacity, shard_evenly, write_shards
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    edge_case_documents,
)
from tests.support import collect_sorted


def varied_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        f"{i} " + "x" * min(3000, int(rng.lognormvariate(4, 1))) for i in range(count)
    ]


def shard_bytes(sharded_df) -> list[int]:
    """Return each shard's size in bytes, asserting that slots are contiguous and identical texts are adjacent."""
    shards = defaultdict(list)
    group_starts = defaultdict(list)
    for shard, slot, text in collect_sorted(
        sharded_df, "shard", "slot", "coalesce(text, '')"
    ):
        assert slot == len(shards[shard])
        shards[shard].append(len(text.encode()) + 8)
        group_starts[text].append((shard, slot - len(group_starts[text])))
    assert all(len(set(starts)) == 1 for starts in group_starts.values())
    assert list(shards) == list(range(len(shards)))
    return [sum(sizes) for sizes in shards.values()]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 120), max_size=150), st.integers(1, 100))
def test_pack_bins_matches_brute_force_best_fit_decreasing(sizes, capacity):
    free_by_bin, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free_space, bin_id)
            for bin_id, free_space in enumerate(free_by_bin)
            if free_space >= sizes[item]
        ]
        free_space, expected[item] = min(
            candidates, default=(capacity, len(free_by_bin))
        )
        free_by_bin[expected[item] : expected[item] + 1] = [free_space - sizes[item]]
    assert dict(enumerate(pack_bins(np.array(sizes, np.int64), capacity))) == expected


def test_tree_stays_balanced():
    tree = BinCapacityTree()
    for free_space in range(4096):
        tree.add(free_space, free_space)
    assert tree.height == 13
    for _ in range(4000):
        tree.take_tightest(50)
    assert tree.height <= 1.45 * math.log2(96 + 2)


def test_shard_by_capacity_minimizes_shard_count(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TIER_BUNDLES", 64)
    sizes = shard_bytes(
        shard_by_capacity(
            make_documents(spark, enumerate(varied_texts(4000) + varied_texts(99))),
            20_000,
        )
    )
    assert max(sizes) <= 20_000 and len(sizes) == math.ceil(sum(sizes) / 20_000)


def test_many_shards_are_packed_in_bounded_partitions_with_contiguous_ids(
    spark, large, monkeypatch
):
    def pack_bins_with_size_check(sizes: np.ndarray, capacity: int) -> np.ndarray:
        assert len(sizes) < 1200
        return pack_bins(sizes, capacity)

    monkeypatch.setattr(sharding, "LANE_BUNDLES", 1000)
    monkeypatch.setattr(sharding, "pack_bins", pack_bins_with_size_check)
    docs = make_documents(spark, {i: f"{i:052}" for i in range(4000)})
    assert shard_bytes(shard_by_capacity(docs, 100)) == [60] * 4000


def test_packing_wastes_at_most_one_shard_per_partition(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TIER_BUNDLES", 64)
    monkeypatch.setattr(sharding, "LANE_BUNDLES", 200)
    sizes = shard_bytes(
        shard_by_capacity(make_documents(spark, enumerate(varied_texts(4000))), 10_000)
    )
    assert max(sizes) <= 10_000 and len(sizes) <= math.ceil(sum(sizes) / 10_000) + 3


def test_hot_key_is_not_split_and_other_shards_are_balanced(spark, large, monkeypatch):
    monkeypatch.setattr(sharding, "TIER_BUNDLES", 64)
    docs = make_documents(spark, enumerate(varied_texts(4000) + ["h" * 92] * 2000))
    sharded_df = shard_evenly(docs, 8)
    hot_size, *other_sizes = shard_bytes(sharded_df)
    assert (
        hot_size == 200_000
        and len(other_sizes) == 7
        and min(other_sizes) > 0.99 * max(other_sizes)
    )
    assert collect_sorted(shard_evenly(docs.repartition(3), 8)) == collect_sorted(
        sharded_df
    )


def test_shards_with_custom_group_and_size_are_written_in_slot_order(spark, tmp_path):
    docs = make_documents(
        spark, [(i, "", source) for i, source in enumerate([*"aaabbc", None, None])]
    )
    write_shards(
        shard_by_capacity(docs, 4, group=F.col("source"), size=F.lit(1)),
        f"{tmp_path}/out",
    )
    files = [
        pq.read_table(file).to_pydict()
        for file in sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    ]
    assert [set(file["source"]) for file in files] == [{"a", "c"}, {"b", None}]
    assert [file["slot"] for file in files] == [[0, 1, 2, 3]] * 2


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    sharded_df = shard_evenly(docs, 3)
    sizes = shard_bytes(sharded_df)
    assert sizes[0] == len(LONG_TEXT.encode()) + 8 and len(sizes) == 3
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert collect_sorted(sharded_df, "size", "key") == [("size", "key")] * len(
        EDGE_CASE_ROWS
    )


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    assert shard_bytes(shard_evenly(make_documents(spark, {1: "a", 2: "bb"}), 24)) == [
        10,
        9,
    ]
    assert (
        shard_evenly(make_documents(spark, []), 24).count()
        == shard_by_capacity(make_documents(spark, []), 9).count()
        == 0
    )
