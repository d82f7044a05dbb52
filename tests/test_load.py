"""Tests for the warehouse load. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stallbook.jobs.backlog import merge_fact_backlog
from stallbook.jobs.load import (
    MergeConflictError,
    WarehouseLoad,
    load_warehouse,
    resolve_batch_time,
)
from stallbook.jobs.nightly import load_and_refresh
from stallbook.jobs.preview import warehouse_load_preview
from stallbook.jobs.repair import union_id_maps, repair_warehouse
from stallbook.jobs.replay import replay_quarantine
from stallbook.plans.export import SourceExport
from stallbook.plans.load import LoadRules
from stallbook.quality import check_warehouse_keys
from stallbook.sources.releases import Store, open_tables
from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    FACTS,
    FACTS_BY_ORDER,
    HELD_ORDERS,
    PRODUCTS,
    STAGED_FACTS,
    UNLOADED_ORDERS,
    WAREHOUSE_TABLES,
)
from tests.market import (
    OLD_TIMESTAMP,
    MarketBuilder,
    minimal_market,
    person,
    progress,
    utc,
    ware,
)
from tests.support import collect_sorted

NOW = utc("2025-03-01 03:00")
LATER = NOW + timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def load(spark, store, tmp_path_factory):
    """Return a function that loads a market's export. The first call also seeds the warehouse tables."""

    def run_load(market: MarketBuilder, batch_time=NOW, **rules):
        export_dir = market.write(tmp_path_factory.mktemp("export"))
        store.seed(export_dir, WAREHOUSE_TABLES)
        return load_warehouse(
            spark, export_dir, store.location, batch_time, LoadRules(**rules)
        ).release

    return run_load


def test_load_updates_matched_rows_and_inserts_product_on_price_change(load):
    market = (
        minimal_market()
        .customer(2, "Bob")
        .fact()
        .fact(product=900)
        .source_customer(1, address=None)
    )
    release = load(
        market.source_order(5, status="done").source_order(6, product=ware("Top", "12"))
    )
    assert collect_sorted(
        release.read(CUSTOMERS), "customer_id", "customer_address", "load_dttm"
    ) == [
        (1, None, NOW),
        (2, "1 Main St", utc(OLD_TIMESTAMP)),
    ]
    (_, old_price), (new_id, new_price) = collect_sorted(
        release.read(PRODUCTS), "product_id", "product_price"
    )
    assert (old_price, new_price) == (Decimal(10), Decimal(12))
    assert new_id > 900, "a new product must not adopt an orphaned fact"
    assert collect_sorted(
        release.read_with_actions(FACTS), "product_id", "order_status", "action"
    ) == [
        (1, "done", "updated"),
        (900, "created", "kept"),
        (new_id, "created", "inserted"),
    ]


def test_unloaded_orders_are_reported_with_reason(load):
    market = (
        MarketBuilder()
        .source_customer(1)
        .source_customer(2, email=None)
        .source_order(1)
    )
    market.source_order(2, customer=None).source_order(3, customer=99).source_order(
        4, customer=2
    )
    market.source_order(
        5, customer=2, craftsman=person("craftsman", None)
    ).source_order(6, product=ware("Top", None))
    market.source_order(7, product=ware("Cup")).source_order(
        8, product=ware("Cup", category="clay")
    )
    market.source_order(9, created="2024-05-05").source_order(
        9, created="2024-05-05", status="done"
    )
    release = load(market)
    assert release.read(FACTS).count() == 1
    assert collect_sorted(
        release.read(UNLOADED_ORDERS), "source_order_id", "reason"
    ) == [
        (2, "no_customer"),
        (3, "no_customer"),
        (4, "customer_key"),
        (5, "craftsman_key"),
        (6, "product_key"),
        (7, "quarantined_key"),
        (8, "quarantined_key"),
        (9, "quarantined_fact"),
        (9, "quarantined_fact"),
    ]
    quarantined = collect_sorted(
        release.read(PRODUCTS.quarantine), "product_type", "reason"
    )
    assert quarantined == [("clay", "conflict"), ("toys", "conflict")]


def test_order_is_reported_unloaded_once_and_only_if_it_has_no_loaded_facts(load):
    # Craftsman Max is duplicated. Source customer 1 has two emails and shares the first with customer 2.
    market = (
        minimal_market()
        .craftsman(2)
        .source_customer(1)
        .source_customer(1, email="other")
        .source_customer(2)
    )
    release = load(
        market.source_order(1)
        .source_order(2, customer=2, status="done")
        .source_order(3, customer=9)
    )
    assert release.read(FACTS).count() == 2
    unloaded = collect_sorted(
        release.read(UNLOADED_ORDERS), "source_order_id", "reason"
    )
    assert unloaded == [(2, "quarantined_fact"), (3, "no_customer")]


def test_new_surrogate_ids_differ_across_tables(load):
    release = load(MarketBuilder().source_customer(1).source_order(1))
    assert (
        len(
            {
                collect_sorted(release.read(table), table.id)[0]
                for table in WAREHOUSE_TABLES
            }
        )
        == 4
    )


def test_nightly_load_and_backlog_merge_are_idempotent_per_run_id(
    spark, store, tmp_path
):
    market = (
        minimal_market()
        .source_customer(1)
        .source_order(1, created=None)
        .source_order(2)
    )
    market.add(
        STAGED_FACTS,
        **dict.fromkeys(FACTS.foreign_ids, 1),
        **progress(None),
        load_dttm=NOW,
    )
    export_dir = market.write(tmp_path / "export")
    mart_dir = str(tmp_path / "mart")
    runs = [
        load_and_refresh(
            spark, export_dir, store.location, mart_dir, NOW, run_id="monday"
        )
        for _ in range(2)
    ]
    assert runs[0][0].counts == runs[1][0].counts and runs[0][1] == runs[1][1]
    for _ in range(2):
        assert (
            merge_fact_backlog(
                spark, export_dir, store.location, "monday"
            ).release.number
            == 2
        )
    assert (
        store.current().read(FACTS).count() == 3
        and open_tables(spark, mart_dir).number == 1
    )


def test_replay_resolves_accumulated_conflicts_once_and_preserves_later_loads(
    spark, store, load
):
    market = minimal_market().source_customer(1)
    market.source_order(1, product=ware("Cup")).source_order(
        2, product=ware("Cup", category="clay"), created=None
    )
    for created in ("2024-05-05", "2024-06-06"):
        market.source_order(3, created=created).source_order(
            3, created=created, status="delivery"
        )
    load(market)
    second = load(
        MarketBuilder()
        .source_customer(1)
        .source_order(3, created="2024-06-06", status="done"),
        LATER,
    )
    assert collect_sorted(second.read(FACTS.quarantine), "load_dttm") == [(NOW,)] * 4
    assert collect_sorted(second.read(HELD_ORDERS), "source_order_id") == [(1,), (2,)]

    replay_time = LATER + timedelta(hours=1)
    replayed = replay_quarantine(spark, store.location, replay_time)
    facts = collect_sorted(
        replayed.read(FACTS), "month(order_created_date)", "order_status", "load_dttm"
    )
    assert facts == [
        (None, "created", replay_time),
        (1, "created", replay_time),
        (5, "delivery", replay_time),
        (6, "done", LATER),
    ]
    assert collect_sorted(
        replayed.read(PRODUCTS.settled), "product_name", "product_type"
    ) == [("Cup", "toys")]
    assert replay_quarantine(spark, store.location).number == replayed.number


def test_identical_orders_stay_distinct_when_fact_key_includes_order_id(
    spark, store, load
):
    first = load(
        minimal_market().fact().source_customer(1).source_order(8).source_order(7),
        by_order_id=True,
    )
    columns = ("source_order_id", "order_id = 1", "action")
    assert collect_sorted(first.read_with_actions(FACTS_BY_ORDER), *columns) == [
        (7, True, "updated"),
        (8, False, "inserted"),
    ]
    second = load(
        MarketBuilder()
        .source_customer(1)
        .source_order(8, status="done")
        .source_order(6),
        LATER,
    )
    actual = collect_sorted(second.read_with_actions(FACTS_BY_ORDER), *columns)
    assert actual == [(6, False, "inserted"), (7, True, "kept"), (8, False, "updated")]
    with pytest.raises(ValueError, match="source order id"):
        store.draft().add(FACTS, second.read(FACTS))


def market_with_conflicting_addresses() -> MarketBuilder:
    market = minimal_market().source_customer(1)
    market.source_order(
        1, craftsman=person("craftsman", "Max", address="Elm St"), created="2024-06-01"
    )
    return market.source_order(
        2, craftsman=person("craftsman", "Max", address="Oak St"), created="2024-02-01"
    )


def test_on_conflict_latest_uses_latest_order(load):
    release = load(
        market_with_conflicting_addresses().source_order(
            3, created="2024-02-01", status="done"
        ),
        on_conflict="latest",
    )
    assert collect_sorted(
        release.read(CRAFTSMEN), "craftsman_id", "craftsman_address"
    ) == [(1, "Elm St")]
    assert collect_sorted(
        release.read(FACTS), "month(order_created_date)", "order_status"
    ) == [(2, "done"), (6, "created")]


def test_failed_load_leaves_warehouse_unchanged_and_skips_refresh(
    spark, store, tmp_path
):
    export_dir = market_with_conflicting_addresses().write(tmp_path / "export")
    mart_dir = str(tmp_path / "mart")
    before = store.seed(export_dir, WAREHOUSE_TABLES)
    with pytest.raises(MergeConflictError, match="d_craftsman.*Max"):
        load_and_refresh(
            spark,
            export_dir,
            store.location,
            mart_dir,
            NOW,
            LoadRules(on_conflict="fail"),
        )
    assert store.current().tables == before.tables
    assert not open_tables(spark, mart_dir).tables


def test_reload_only_updates_timestamps_and_reinserts_null_key_rows(load):
    market = (
        MarketBuilder()
        .source_customer(1)
        .source_customer(2, None)
        .source_order(1)
        .source_order(2, customer=2)
    )
    first, second = load(market), load(market, LATER)
    assert collect_sorted(first.read(FACTS).drop("load_dttm")) == collect_sorted(
        second.read(FACTS).drop("load_dttm")
    )
    assert collect_sorted(second.read(CUSTOMERS), "customer_name", "load_dttm") == [
        (None, NOW),
        (None, LATER),
        ("Ann", LATER),
    ]
    third = load(
        market, LATER + timedelta(days=1), insert_null_keys=False, stamp_unchanged=False
    )
    assert all(
        collect_sorted(third.read(table)) == collect_sorted(second.read(table))
        for table in WAREHOUSE_TABLES
    )
    assert collect_sorted(third.read(CUSTOMERS.quarantine), "reason") == [("null_key",)]


def test_load_rewrites_only_affected_month_partitions(load):
    first = load(
        MarketBuilder()
        .source_customer(1)
        .source_order(1)
        .source_order(2, created="2024-02-10")
    )
    second = load(
        MarketBuilder().source_customer(1).source_order(3, created="2024-02-11"), LATER
    )
    assert second.folders(FACTS, ["2024-01"]) == first.folders(FACTS, ["2024-01"])
    assert collect_sorted(
        second.read_with_actions(FACTS), "order_created_date", "action"
    ) == [
        (date(2024, 1, 10), "kept"),
        (date(2024, 2, 10), "kept"),
        (date(2024, 2, 11), "inserted"),
    ]


def test_resumed_load_reuses_merged_dimensions_and_matches_preview(
    spark, store, odd_dir
):
    store.seed(odd_dir, WAREHOUSE_TABLES)
    interrupted_load = WarehouseLoad(
        store, SourceExport.at(spark, odd_dir), NOW, run_id="night"
    )
    interrupted_load.merge_dimensions()
    assert store.current().number == 1
    result = load_warehouse(spark, odd_dir, store.location, NOW, run_id="night")
    assert result.release.folders(CUSTOMERS) == interrupted_load.draft.folders(
        CUSTOMERS
    )
    preview_counts = collect_sorted(
        warehouse_load_preview(spark, odd_dir),
        "table_name",
        "inserted",
        "changed + unchanged",
    )
    assert (
        collect_sorted(result.summary(), "table_name", "inserted", "updated")
        == preview_counts
    )
    for table in WAREHOUSE_TABLES:
        ids = collect_sorted(result.release.read(table), table.id)
        assert len(set(ids)) == len(ids)
        assert set(collect_sorted(store.release(1).read(table), table.id)) < set(
            ids
        ) - {(None,)}


def test_batch_time_is_always_after_previous_load(spark, tmp_path):
    warehouse = open_tables(spark, minimal_market().fact(stamp=NOW).write(tmp_path))
    assert resolve_batch_time(warehouse, LATER) == LATER
    assert (
        resolve_batch_time(warehouse, NOW)
        == resolve_batch_time(warehouse, utc(OLD_TIMESTAMP))
        == NOW + timedelta(seconds=1)
    )


def test_repeated_backlog_merge_updates_no_rows(spark, store, odd_dir):
    store.seed(odd_dir, [FACTS])
    first, second = (
        merge_fact_backlog(spark, odd_dir, store.location).counts[FACTS.name]
        for _ in range(2)
    )
    assert first["updated"] > 0
    assert first["quarantined"] > 0
    assert second["updated"] == 0


def test_repair_deduplicates_by_key_and_is_idempotent(spark, store, odd_dir):
    store.seed(odd_dir, WAREHOUSE_TABLES)
    first = repair_warehouse(spark, store.location)
    assert {name for (name,) in collect_sorted(union_id_maps(first), "table_name")} == {
        table.name for table in WAREHOUSE_TABLES
    }
    assert (
        collect_sorted(check_warehouse_keys(spark, store.location), "surplus_rows")
        == [(0,)] * 4
    )
    second = repair_warehouse(spark, store.location)
    assert union_id_maps(second).isEmpty()
    assert all(
        collect_sorted(second.read(table)) == collect_sorted(first.read(table))
        for table in WAREHOUSE_TABLES
    )


def test_load_rules_reject_unknown_conflict_policy():
    with pytest.raises(ValueError, match="conflicts"):
        LoadRules(on_conflict="guess")
