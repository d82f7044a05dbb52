"""Test the physical plan properties that jobs rely on to scale to very large tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stallbook import reports
from stallbook.crosscheck import get_sql
from stallbook.jobs import figures, mart, preview
from stallbook.models import matching
from stallbook.operators import sizing, skew
from stallbook.operators.merge import merge
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.plans.changes import (
    ALL_TIMESTAMP_COLUMNS,
    DIMENSION_TIMESTAMP_COLUMNS,
    orders_changed_since,
    changes_by_customer,
)
from stallbook.plans.differences import count_table_changes
from stallbook.plans.export import SourceExport
from stallbook.plans.load import LoadRules, fact_versions
from stallbook.plans.report import build_customer_report, known_figures
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    DIMENSIONS,
    FACTS,
    FACTS_BY_ORDER,
    MART,
    LOAD_TIMESTAMP,
)
from tests.market import minimal_market, utc, ware
from tests.support import (
    as_if_large,
    assert_matches_sql,
    broadcast_threshold,
    explain_plan,
    collect_sorted,
    settings,
)


def shuffle_keys(df) -> list[str]:
    """Return the first partitioning key of each shuffle in the plan."""
    return re.findall(r"Exchange \w+partitioning\((\w+)", explain_plan(df))


def shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan."""
    inputs = re.findall(r"\) Exchange\nInput.*", explain_plan(df, "formatted"))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_report_plan_avoids_wide_columns_python_udfs_and_unscalable_operators(
    spark, odd_dir
):
    plan = explain_plan(
        build_customer_report(Warehouse.at(spark, odd_dir)), "formatted"
    )
    for unwanted in (
        "product_description",
        "craftsman_name",
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert unwanted not in plan


def test_monthly_measures_shuffle_facts_once(spark, odd_dir):
    assert shuffle_keys(reports.monthly_measures(spark, odd_dir)) == ["customer_id"]


def test_top_craftsmen_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain_plan(reports.customer_top_craftsmen(spark, odd_dir)),
    )


def test_both_favourites_share_one_fact_scan(spark, odd_dir):
    def count_fact_scans(df) -> int:
        return len(
            re.findall(r"Location: .*/f_order.parquet", explain_plan(df, "formatted"))
        )

    assert count_fact_scans(reports.monthly_favourites(spark, odd_dir)) == 1
    assert count_fact_scans(build_customer_report(Warehouse.at(spark, odd_dir))) == 2


def test_preview_scans_export_once_per_table(spark, odd_dir, monkeypatch):
    scan_counts = {}
    original_outcome = preview._outcome

    def outcome_spy(target_df, source_df, table):
        df = original_outcome(target_df, source_df, table)
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        lines = [
            leaves.apply(index).simpleString(100) for index in range(leaves.size())
        ]
        scan_counts[table] = sum(
            bool(re.match(r"Relation .*craftsman_name.*product_name", line))
            for line in lines
        )
        return df

    monkeypatch.setattr(preview, "_outcome", outcome_spy)
    preview.warehouse_load_preview(spark, odd_dir)
    # Each dimension's single scan is cached, then reused for its own counts and the fact lookups.
    assert scan_counts == {**dict.fromkeys(DIMENSIONS, 0), FACTS: 1}


def test_date_filters_are_pushed_down(spark, odd_dir):
    plan = explain_plan(reports.cohort_retention(spark, odd_dir), "formatted")
    assert re.search(r"PushedFilters: \[.*IsNotNull\(order_created_date\)", plan)


def test_large_dimensions_use_salted_join_instead_of_broadcast(spark, odd_dir, large):
    plan = explain_plan(reports.order_details(spark, odd_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(customer_id.*_salt", plan)


@pytest.mark.parametrize(
    "query",
    [reports.order_details, reports.changed_orders, reports.affected_customer_history],
)
def test_facts_are_not_shuffled_when_measured_dimension_size_is_small(
    spark, odd_dir, query
):
    with as_if_large(spark, threshold=0):
        df = query(spark, odd_dir)
        assert not shuffle_keys(df)
        assert_matches_sql(df, odd_dir, get_sql(query))


def test_unmatched_ids_are_broadcast_when_dimension_ids_exceed_limit(
    spark, odd_dir, monkeypatch
):
    expected = collect_sorted(Warehouse.at(spark, odd_dir).orders("order_id"))
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1)
    with broadcast_threshold(spark, 0):
        orders_df = Warehouse.at(spark, odd_dir).orders("order_id")
        assert explain_plan(orders_df).count("LeftAnti, BuildRight") == 3
        assert not shuffle_keys(orders_df)
        assert collect_sorted(orders_df) == expected


@pytest.mark.parametrize("copies", [1, 1500], ids=["spread keys", "hot key"])
def test_merge_strategies_agree_and_small_batch_avoids_target_shuffle(
    spark, tmp_path, copies
):
    market = minimal_market()
    for customer_id in [*range(2, 3000), *[1] * copies]:
        market.fact(customer_id)
    target_df = open_tables(spark, market.fact(created=None).write(tmp_path)).read(
        FACTS
    )
    updates_df = target_df.where("customer_id < 3").withColumn(
        "order_status", F.lit("done")
    )
    source_df = updates_df.union(updates_df.withColumn("product_id", F.lit(2)))
    batch_df = stash(
        deduplicate_by_rank(source_df, FACTS.key, [LOAD_TIMESTAMP, *FACTS.attributes])
    )

    expected = merge(target_df, batch_df, FACTS)
    assert dict(collect_sorted(expected.groupBy("action").count())) == {
        "inserted": 4,
        "updated": copies + 1,
        "kept": 2998,
    }
    expected = collect_sorted(expected)
    with as_if_large(spark):
        merged_df = merge(target_df, batch_df, FACTS)
        assert ("_salt" if copies > 1 else "_piece") in explain_plan(merged_df)
        assert collect_sorted(merged_df) == expected
    with as_if_large(spark, threshold=0):
        merged_df = merge(target_df, batch_df, FACTS)
        assert "LeftOuter, BuildRight" in explain_plan(merged_df)
        assert collect_sorted(merged_df) == expected


def test_large_batch_merge_shuffles_dense_months_once_and_no_others(
    spark, tmp_path, monkeypatch
):
    market = minimal_market()
    for customer_id in range(1200):
        market.fact(
            customer_id,
            created=f"2024-{customer_id % 12 + 1:02}-{customer_id % 25 + 1:02}",
        )
    target_df = open_tables(spark, market.fact(created=None).write(tmp_path)).read(
        FACTS
    )
    updates_df = target_df.where(
        "month(order_created_date) = 12 OR customer_id < 11"
    ).withColumn("order_status", F.lit("done"))
    batch_df = stash(
        updates_df.union(updates_df.withColumn("product_id", F.lit(2))).drop(FACTS.id)
    )
    expected = collect_sorted(merge(target_df, batch_df, FACTS))

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10_000)
    with as_if_large(spark, threshold=0):
        merged_df = merge(target_df, batch_df, FACTS)
        plan = explain_plan(merged_df, "formatted")
        # Only target rows have an order_id, so it identifies their shuffle.
        (target_exchange,) = re.findall(r"\) Exchange\nInput.*order_id.*", plan)
        assert (
            "_piece" in target_exchange
            and "GreaterThanOrEqual(order_created_date,2024-12-01)" in plan
        )
        assert collect_sorted(merged_df) == expected


def test_order_resolution_does_not_shuffle_product_description(spark, odd_dir, large):
    resolved_df = SourceExport.at(spark, odd_dir).resolve(
        open_tables(spark, odd_dir).read_all(DIMENSIONS)
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", explain_plan(resolved_df, "formatted")
    )
    assert shuffle_inputs and not any(
        "product_description" in columns for columns in shuffle_inputs
    )


def test_duplicate_lookup_keys_are_split_across_partitions(spark, tmp_path):
    market = (
        minimal_market()
        .source_order(1)
        .source_order(2)
        .source_order(3, customer=2, product=ware("Unknown"))
    )
    for product_id in range(2, 40):
        market.product(product_id).source_customer(1)
    data_dir = market.source_customer(2).write(tmp_path)

    def stage_and_resolve():
        export = SourceExport.at(spark, data_dir)
        return export.staged(), export.resolve(
            open_tables(spark, data_dir).read_all(DIMENSIONS), "left"
        )

    expected = [collect_sorted(df) for df in stage_and_resolve()]
    assert list(map(len, expected)) == [2 * 38 + 1, 2 * 39 + 1]
    with as_if_large(spark):
        assert all(
            re.search(r"hashpartitioning\(.*_piece", explain_plan(df))
            for df in stage_and_resolve()
        )
        assert [collect_sorted(df) for df in stage_and_resolve()] == expected


def test_exploded_match_and_blocking_keys_are_never_broadcast(
    spark, odd_dir, monkeypatch
):
    plans = []

    def stash_spy(df):
        plans.append(explain_plan(df))
        return stash(df)

    monkeypatch.setattr(matching, "stash", stash_spy)
    matching.customer_fuzzy_matching(spark, odd_dir)
    joins = set(re.findall(r"(\w+Join) \[(clue|block)#", "".join(plans)))
    assert joins == {("SortMergeJoin", "clue"), ("SortMergeJoin", "block")}


@pytest.mark.parametrize(
    "stamps",
    [ALL_TIMESTAMP_COLUMNS, DIMENSION_TIMESTAMP_COLUMNS],
    ids=["all stamps", "dimension stamps"],
)
def test_changes_are_aggregated_before_customer_join(spark, odd_dir, large, stamps):
    warehouse = Warehouse.at(spark, odd_dir)
    watermark = date(2024, 12, 24)
    changes_df = changes_by_customer(warehouse, watermark, stamps)
    assert not re.search(
        r"hashpartitioning\(customer_id.*_salt", explain_plan(changes_df)
    )
    grouped_orders = orders_changed_since(warehouse, watermark, "customer_id").groupBy(
        "customer_id"
    )
    assert (
        collect_sorted(changes_df)
        == collect_sorted(grouped_orders.agg(F.count("*"), F.max(F.greatest(*stamps))))
        != []
    )


def test_report_prunes_load_timestamps_when_not_requested(spark, odd_dir):
    warehouse = Warehouse.at(spark, odd_dir)
    report_df = build_customer_report(warehouse, stamps=())
    assert LOAD_TIMESTAMP not in explain_plan(report_df, "formatted")
    assert collect_sorted(report_df) == collect_sorted(
        build_customer_report(warehouse).drop("loaded_at")
    )


def market_with_large_dimensions(data_dir) -> str:
    """Write one craftsman, 300 products and 300 customers with long addresses. Some facts have orphaned foreign keys."""
    market = minimal_market()
    for number in range(2, 301):
        market.product(number, f"Item {number}").customer(
            number, address=f"{number} Long Lane " * 20
        )
    for number in range(1, 331):
        market.fact(customer=number, product=331 - number)
    return market.write(data_dir)


@pytest.mark.parametrize("described", [Warehouse.all_facts, Warehouse.orders])
@pytest.mark.parametrize(
    "limit", [1_000, 10_000], ids=["few products fit", "half the products fit"]
)
def test_facts_are_shuffled_before_wide_columns_are_joined(
    spark, tmp_path, monkeypatch, described, limit
):
    data_dir = market_with_large_dimensions(tmp_path)
    columns = "order_id", "craftsman_name", "customer_address", "product_name"
    expected = collect_sorted(described(Warehouse.at(spark, data_dir), *columns))
    assert len(expected) == (330 if described is Warehouse.all_facts else 270)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    with as_if_large(spark, threshold=0):
        df = described(Warehouse.at(spark, data_dir), *columns)
        fact_shuffle_columns = set().union(
            *(names for names in shuffled_columns(df) if "order_id" in names)
        )
        assert fact_shuffle_columns & set(columns) == {"order_id", "product_name"}
        assert ("_part_product_id" in explain_plan(df)) == (limit > 1_000)
        assert collect_sorted(df) == expected


def market_with_buyers(data_dir, num_customers: int) -> str:
    """Write customers with two orders each, plus one hot customer with a fifth of all orders."""
    market = minimal_market().product(2, category="wool").craftsman(2)
    for number in range(2, num_customers + 2):
        market.customer(number).fact(number).fact(
            number, product=2, craftsman=number % 2 + 1
        )
    for number in range(num_customers // 2):
        market.fact(product=1 + bool(number % 3), craftsman=number % 2 + 1)
    return market.write(data_dir)


def test_store_and_backfill_figures_scale_partition_count_with_facts(
    spark, tmp_path, monkeypatch, large
):
    data_dir = market_with_buyers(tmp_path / "in", 800)
    partition_counts = []

    def known_figures_spy(warehouse):
        df = known_figures(warehouse)
        partition_counts.extend(
            re.findall(
                r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION",
                explain_plan(df),
            )
        )
        return df

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(figures, "known_figures", known_figures_spy)
    figures.store_figures(spark, data_dir, str(tmp_path / "out"))
    figures.backfill_figures(
        spark, data_dir, str(tmp_path / "out"), "2024-01", "2024-02"
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 2000 / 50


def max_partition_rows(df) -> int:
    return max(Counter(collect_sorted(df, "spark_partition_id()")).values())


@pytest.mark.parametrize("buyers", [800, 2400])
def test_monthly_measures_partition_size_stays_bounded(
    spark, tmp_path, monkeypatch, buyers
):
    data_dir = market_with_buyers(tmp_path, buyers)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 150)
    with as_if_large(spark, threshold=0):
        df = reports.monthly_measures(spark, data_dir)
        assert max_partition_rows(df) <= 150
        assert_matches_sql(df, data_dir, get_sql(reports.monthly_measures))


@pytest.mark.parametrize("products", [400, 1200])
@pytest.mark.parametrize(
    "column", ["product_price", "product_id"], ids=["looked up", "only checked"]
)
def test_large_dimension_join_partition_size_stays_bounded(
    spark, tmp_path, monkeypatch, products, column
):
    market = minimal_market().fact(product=products + 2)
    for product_id in range(2, products + 2):
        market.product(product_id, f"Item {product_id}").fact(product=product_id).fact(
            product=product_id
        ).fact()
    data_dir = market.product(2, "Item 2").write(tmp_path)
    expected = collect_sorted(Warehouse.at(spark, data_dir).sales("order_id", column))

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    with as_if_large(spark), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}
    ):
        sales_df = Warehouse.at(spark, data_dir).sales("order_id", column)
        assert max_partition_rows(sales_df) <= 250
        assert sum("order_id" in names for names in shuffled_columns(sales_df)) == 2
        assert collect_sorted(sales_df) == expected


def test_key_exceeding_rows_per_task_is_hot_regardless_of_share(
    spark, monkeypatch, large
):
    facts_df = spark.range(4000).selectExpr("if(id < 300, 0, id) AS customer_id")
    assert not skew.SkewProfile(facts_df).hot(["customer_id"])
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    hot_keys = skew.SkewProfile(facts_df).hot(["customer_id"])
    assert hot_keys and collect_sorted(
        facts_df.where(hot_keys.is_hot()).distinct()
    ) == [(0,)]


def test_refresh_preserves_ids_without_shuffling_final_report(
    spark, tmp_path, monkeypatch, large
):
    market = minimal_market().fact(created="2024-01-10").fact(created="2024-03-10")
    location = str(tmp_path / "mart")
    shuffle_inputs = []
    original_write_report = mart._write_report
    mart.rebuild_mart(spark, market.write(tmp_path / "before"), location)
    ids_before = dict(
        collect_sorted(open_tables(spark, location).read(MART), "report_period", "id")
    )

    def write_report_spy(draft, report_df, rules):
        shuffle_inputs.extend(shuffled_columns(report_df))
        return original_write_report(draft, report_df, rules)

    monkeypatch.setattr(mart, "_write_report", write_report_spy)
    mart.refresh_mart(
        spark,
        market.fact(created="2024-02-10", stamp="2025-01-01").write(tmp_path / "after"),
        location,
    )
    assert shuffle_inputs and not any(
        "customer_money" in names for names in shuffle_inputs
    )
    ids_after = dict(
        collect_sorted(open_tables(spark, location).read(MART), "report_period", "id")
    )
    assert ids_after.pop("2024-02") not in ids_before.values()
    assert ids_after == ids_before


@pytest.mark.parametrize("buyers", [800, 2400])
def test_monthly_favourites_partition_size_stays_bounded(
    spark, tmp_path, monkeypatch, buyers
):
    data_dir = market_with_buyers(tmp_path, buyers)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 150)
    with as_if_large(spark, threshold=0):
        df = reports.monthly_favourites(spark, data_dir)
        assert max_partition_rows(df) <= 150
        assert_matches_sql(df, data_dir, get_sql(reports.monthly_favourites))


def test_facts_without_hot_keys_are_validated_in_one_shuffle(spark, tmp_path, large):
    market = minimal_market().source_customer(1).source_order(1).source_order(1)
    for status in ("created", "done"):
        market.source_order(2, status=status).source_order(
            3, created=None, status=status
        )
    data_dir = market.write(tmp_path)
    resolved_df = stash(
        SourceExport.at(spark, data_dir).resolve(
            open_tables(spark, data_dir).read_all(DIMENSIONS), "left"
        )
    )
    validated_df = fact_versions(
        resolved_df, skew.HotKeys(FACTS_BY_ORDER.key), utc("2025-03-01"), LoadRules()
    )
    assert len(shuffle_keys(validated_df)) == 1
    assert collect_sorted(validated_df, "source_order_id", "reason") == [
        (1, None),
        *[(2, "conflict")] * 2,
        *[(3, None)] * 2,
    ]


def test_product_lookup_joins_on_hash_of_name_and_description(spark, tmp_path, large):
    market = minimal_market().source_customer(1)
    for number, (name, description) in enumerate(
        [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None)], 2
    ):
        market.product(number, name, description=description)
        market.source_order(number, product=ware(name, description=description))
    data_dir = market.write(tmp_path)
    resolved_df = SourceExport.at(spark, data_dir).resolve(
        open_tables(spark, data_dir).read_all(DIMENSIONS), "left"
    )
    assert not any("product_name" in names for names in shuffled_columns(resolved_df))
    assert collect_sorted(resolved_df, "source_order_id", "product_id") == [
        (2, 2),
        (3, 3),
        (4, 4),
        (5, None),
    ]


def test_consecutive_diffs_reuse_shuffle_of_shared_snapshot(spark, tmp_path, large):
    markets = [
        minimal_market().fact().fact(2).fact(3),
        minimal_market()
        .fact(status=None)
        .fact(2, stamp="2025-01-01")
        .fact(3)
        .fact(created=None)
        .fact(5),
        minimal_market()
        .fact(status=None, stamp="2025-01-02")
        .fact(2, stamp="2025-01-02")
        .fact(3)
        .fact(4),
    ]
    snapshots = [
        open_tables(spark, market.write(tmp_path / str(n))).read(FACTS)
        for n, market in enumerate(markets)
    ]
    counts = count_table_changes(*snapshots[:2], FACTS).union(
        count_table_changes(*snapshots[1:], FACTS)
    )
    assert counts.collect() == [("f_order", 5, 2, 1, 1, 1), ("f_order", 4, 0, 0, 1, 2)]
    assert "ReusedExchange" in explain_plan(counts)
