"""Test operators against brute-force results on skewed data, where one key holds a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from stallbook.operators import sizing
from stallbook.operators.execution import run_concurrently
from stallbook.operators.graphs import bipartite_pagerank, component_roots
from stallbook.operators.joins import (
    lookup_join,
    find_unmatched_rows,
    salted_lookup_join,
)
from stallbook.operators.medians import aggregate_with_median
from stallbook.operators.ordered import (
    as_of_join,
    min_after,
    collapse_runs,
    sum_before,
    with_consecutive_ids,
    with_running_aggregates,
)
from stallbook.operators.ranking import most_frequent, most_frequent_per_column
from stallbook.operators.skew import SkewProfile
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.scratch import stash
from tests.support import broadcast_threshold, explain_plan, collect_sorted, settings

HOT_KEY = 7


def make_dataframe(spark, schema, rows):
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = Random(1)
    keys = [
        HOT_KEY if rng.random() < 1 / 3 else rng.choice([None, *range(10, 90)])
        for _ in range(600)
    ]
    return [
        (key, time, rng.choice([None, -3, 0, 1, 1, 8])) for time, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, events):
    return make_dataframe(spark, "key long, time long, value int", events)


def test_detects_only_the_hot_key_and_salts_it_evenly(spark, large):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {HOT_KEY}, id) AS key"
    )
    hot_keys = SkewProfile(skewed_df).hot(["key"])
    assert collect_sorted(
        skewed_df.where(hot_keys.is_hot()).select("key").distinct()
    ) == [(HOT_KEY,)]
    bucket_counts = hot_keys.salt(skewed_df, "id").groupBy(*hot_keys.salted_key).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 1000


def test_hot_key_replication_is_proportional_to_task_count_on_large_cluster(
    spark, large
):
    zipf_df = spark.range(200_000).selectExpr(
        "id", "if(id % 3 = 0, 0, bigint(pow(5000, id / 200000))) AS key"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 5000,
            "spark.sql.adaptive.coalescePartitions.enabled": True,
        },
    ):
        hot_keys = SkewProfile(zipf_df).hot(["key"])
    lookup_df = hot_keys.replicate(spark.range(5000).toDF("key"))
    assert len(hot_keys.pieces) > 500
    assert lookup_df.count() < 20 * 5000
    assert (
        hot_keys.salt(zipf_df, "id").join(lookup_df, hot_keys.salted_key).count()
        == 200_000
    )


def test_small_tables_skip_hot_key_detection(rows):
    assert not SkewProfile(rows).hot(["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, large, how):
    lookup_df = make_dataframe(
        spark,
        "key long, label string",
        [(HOT_KEY, "a"), (HOT_KEY, "b"), (11, "c"), (None, "d"), (999, "e")],
    )
    expected = rows.join(lookup_df, "key", how)
    assert collect_sorted(
        salted_lookup_join(rows, lookup_df, "key", SkewProfile(rows), "time", how),
        *expected.columns,
    ) == collect_sorted(expected)


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, large):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", f"if(id % 10 < 8, {HOT_KEY}, id % 500) AS key"
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    joined_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{name}": "20k" for name in size_configs}
    ):
        joined_df.collect()
    assert "skew=true" in explain_plan(joined_df)


def test_lookup_join_without_hot_keys_shares_shuffles_with_adjacent_aggregations(
    spark, large
):
    uniform_df = spark.range(6000).selectExpr("id", "id % 500 AS key")
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    plan = explain_plan(
        salted_lookup_join(uniform_df, lookup_df, "key", SkewProfile(uniform_df), "id")
        .groupBy("key")
        .sum("count")
    )
    assert plan.count("Exchange") == 2


def test_find_unmatched_rows_treats_null_keys_as_unmatched(spark, rows):
    keys_df = make_dataframe(spark, "key long", [(HOT_KEY,), (None,), (None,), (999,)])
    assert collect_sorted(find_unmatched_rows(keys_df, rows, "key")) == [
        (None,),
        (None,),
        (999,),
    ]


def test_table_with_underestimated_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1 << 20)
    compressible_df = stash(
        spark.range(2000).selectExpr("id", "repeat('x', 5000) AS text")
    )
    with broadcast_threshold(spark, 100):
        assert sizing.estimated_bytes(compressible_df) < sizing.BROADCAST_BYTES
        assert sizing.try_broadcast(compressible_df) is None
        assert "Broadcast" in explain_plan(
            spark.range(10**6).join(
                sizing.try_broadcast(compressible_df.select("id")), "id"
            )
        )
    with broadcast_threshold(spark, -1):
        assert sizing.try_broadcast(compressible_df.select("id")) is None


def test_median_of_preaggregated_rows(rows, events, large):
    weighted_df = (
        SkewProfile(rows)
        .hot(["key"])
        .condense(rows.selectExpr("key", "value", "1L AS weight"), weight=F.sum)
    )
    assert weighted_df.where(F.col("key") == HOT_KEY).count() == 5
    values_by_key = defaultdict(list)
    for key, _, value in events:
        values_by_key[key] += [] if value is None else [value]
    actual = aggregate_with_median(weighted_df, ["key"], "value", "weight", "middle")
    assert dict(collect_sorted(actual)) == {
        key: median(values) if values else None for key, values in values_by_key.items()
    }


def test_most_frequent_with_and_without_ties(spark):
    df = make_dataframe(
        spark,
        "key long, value string",
        [(1, None), (1, "b"), (1, "B"), (2, None), (2, None), (2, "a")],
    )
    assert collect_sorted(
        most_frequent(df, ["key"], "value", "n", keep_ties=False)
    ) == [(1, "B", 1), (2, None, 2)]
    with_ties = collect_sorted(most_frequent(df, ["key"], "value", "n", keep_ties=True))
    assert with_ties == [(1, None, 1), (1, "B", 1), (1, "b", 1), (2, None, 2)]


def test_running_aggregates_span_partitions_of_hot_key(rows, events, large):
    expected = Counter()
    for key, time, _ in events:
        group = [event for event in events if event[0] == key]
        preceding_sum = sum(
            value or 0 for _, other_time, value in group if other_time < time
        )
        expected[
            key,
            time,
            preceding_sum,
            min(
                (other_time for _, other_time, _ in group if other_time > time),
                default=None,
            ),
        ] += 1
    actual = with_running_aggregates(
        rows, ["key"], ["time"], before=sum_before("value"), next=min_after("time")
    )
    assert Counter(collect_sorted(actual, "key", "time", "before", "next")) == expected


def test_consecutive_ids_follow_byte_order(spark, large):
    names = [
        f"{prefix}{number}"
        for prefix in ("a", "Z", "é", "Ａ", "\U0001f9f6", "")
        for number in range(50)
    ]
    actual = with_consecutive_ids(
        make_dataframe(spark, "name string", zip(names)), "id", 100, ["name"]
    )
    assert collect_sorted(actual, "id", "name") == list(
        enumerate(sorted(names, key=str.encode), 101)
    )


def test_collapse_runs_with_hot_key(rows, events, large):
    history = [(time, value) for key, time, value in events if key == HOT_KEY]
    starts = [next(run) for _, run in groupby(history, lambda event: event[1])]
    ends = [*starts[1:], (None, None)]
    actual = collapse_runs(rows, ["key"], "time", "value").where(
        F.col("key") == HOT_KEY
    )
    expected = [
        (run_no, *start, *end)
        for run_no, (start, end) in enumerate(zip(starts, ends), 1)
    ]
    assert (
        collect_sorted(actual, "run_no", "since", "value", "until", "next_value")
        == expected
    )


def test_as_of_join_matches_latest_event_at_or_before_timestamp(
    spark, rows, events, large
):
    left_rows = [
        (row_id, key, time - row_id % 3 * 20)
        for row_id, (key, time, _) in enumerate(events)
    ]
    expected = [
        (
            row_id,
            max(
                (
                    time
                    for event_key, time, _ in events
                    if key and event_key == key and time <= as_of
                ),
                default=None,
            ),
        )
        for row_id, key, as_of in left_rows
    ]
    actual = as_of_join(
        make_dataframe(spark, "number long, key long, at long", left_rows),
        rows,
        ["key"],
        "at",
        "time",
        "number",
    )
    assert collect_sorted(actual, "number", "event.time") == expected


@pytest.mark.parametrize("threshold", [0, 1 << 20])
def test_connected_components_of_long_chain_large_star_and_cycle(spark, threshold):
    chain = Random(2).sample(range(1000, 1120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
    ]
    edges += [(leaf, 500) for leaf in range(600, 700)]
    edges_df = make_dataframe(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    roots = {
        node: max(root for root in (1, 300, 1000) if root <= node)
        for edge in edges
        for node in edge
    }
    with broadcast_threshold(spark, threshold):
        assert collect_sorted(component_roots(edges_df)) == sorted(
            pair for pair in roots.items() if pair[0] != pair[1]
        )


@pytest.mark.parametrize("threshold", [-1, 1 << 20])
@pytest.mark.parametrize("iterations", [0, 1, 4, 7])
def test_bipartite_pagerank_matches_synchronous_updates(spark, iterations, threshold):
    weights = {(1, 1): 3, (1, 2): 1, (2, 2): 5, (2, 3): 1, (3, 2): 2, (4, 9): 1}
    adjacency = defaultdict(dict)
    for (maker, buyer), weight in weights.items():
        adjacency["maker", maker]["buyer", buyer] = adjacency["buyer", buyer][
            "maker", maker
        ] = weight
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            node: scores[node] / sum(neighbours.values())
            for node, neighbours in adjacency.items()
        }
        scores = {
            node: 0.15
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    edges_df = make_dataframe(
        spark,
        "maker long, buyer long, weight long",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    with broadcast_threshold(spark, threshold):
        actual = dict(
            collect_sorted(
                bipartite_pagerank(edges_df, "maker", "buyer", iterations, 0.85),
                "maker",
                "score",
            )
        )
    assert actual == pytest.approx(
        {node_id: score for (side, node_id), score in scores.items() if side == "maker"}
    )


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


def test_most_frequent_per_column_counts_independently_and_breaks_ties_nulls_last(
    spark,
):
    df = spark.sql(
        "FROM VALUES (1, 'b', 7), (1, 'B', 7), (1, NULL, 5), (2, NULL, 9), (2, NULL, 8), (2, 'a', NULL), "
        "(NULL, 'a', NULL) AS orders(owner, kind, maker) SELECT *"
    )
    actual = most_frequent_per_column(df, ["owner"], kind="of_kind", maker="of_maker")
    assert actual.columns == ["owner", "kind", "of_kind", "maker", "of_maker"]
    assert collect_sorted(actual) == [
        (None, "a", 1, None, 1),
        (1, "B", 1, 7, 2),
        (2, None, 2, 8, 1),
    ]
