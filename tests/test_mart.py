"""Tests for the customer data mart. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.jobs.audit import audit_mart
from stallbook.jobs.figures import backfill_figures, store_figures
from stallbook.jobs.mart import (
    MartConstraintError,
    MartRefresh,
    RefreshRules,
    validate_mart,
    rebuild_mart,
    refresh_mart,
    take_over_log,
    read_report_with_rejects,
)
from stallbook.jobs.naming import name_tables
from stallbook.plans.report import FAVOURITE_COLUMNS, ReportShape
from stallbook.plans.star import Warehouse
from stallbook.reports import changed_orders, monthly_measures
from stallbook.sources import rewrites
from stallbook.sources.releases import Store
from stallbook.sources.tables import (
    FACTS,
    MONTHLY_METRICS,
    LOAD_LOG,
    MART,
    MART_REJECTS,
    STATUS_COUNTS,
    WAREHOUSE_TABLES,
)
from stallbook.trials import mart_refresh_two_nights
from tests.market import MarketBuilder, minimal_market
from tests.support import collect_sorted


@pytest.fixture
def mart(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "mart"))


@pytest.fixture
def stored(tmp_path_factory):
    return lambda market: market.write(tmp_path_factory.mktemp("warehouse"))


def market_with_two_members_per_dimension() -> MarketBuilder:
    return (
        minimal_market()
        .customer(2, "Bob")
        .craftsman(2, "Mia")
        .product(2, "Hat", category="wool", price="30")
    )


def test_monthly_metrics_ignore_nulls_and_interpolate_median(spark, stored):
    market = (
        minimal_market()
        .product(2, price=None)
        .fact(status=None, product=2)
        .fact(created="2024-02-01", product=2)
    )
    for day, status in (
        (11, "done"),
        (12, "Done"),
        (14, "delivery"),
        (19, "in progress"),
    ):
        market.fact(completed=f"2024-01-{day}", status=status)
    metrics_df = monthly_measures(
        spark, stored(market.fact(customer=9).fact(product=9).fact(craftsman=9))
    )
    assert collect_sorted(metrics_df.drop("customer_id", *STATUS_COUNTS)) == [
        ("2024-01", Decimal(40), 4, 5, Decimal(10), Decimal(3)),
        ("2024-02", None, None, 1, None, None),
    ]
    assert collect_sorted(metrics_df, *STATUS_COUNTS) == [
        (0, 1, 1, 1, 3),
        (1, 0, 0, 0, 1),
    ]


def test_ties_are_kept_or_broken_by_smallest_value(spark, stored, mart):
    warehouse_dir = stored(
        market_with_two_members_per_dimension()
        .fact(product=1, craftsman=2)
        .fact(product=2, craftsman=1)
    )
    rebuild_mart(spark, warehouse_dir, mart.location, ReportShape(keep_ties=True))
    assert collect_sorted(mart.current().read(MART), *FAVOURITE_COLUMNS) == [
        ("toys", 1),
        ("toys", 2),
        ("wool", 1),
        ("wool", 2),
    ]
    rebuild_mart(spark, warehouse_dir, mart.location)
    assert collect_sorted(mart.current().read(MART), *FAVOURITE_COLUMNS) == [
        ("toys", 1)
    ]
    assert collect_sorted(mart.current().read(LOAD_LOG)) == [(1, date(2023, 1, 1))]


@pytest.mark.parametrize(
    ("scope", "in_february"), [("customer", "toys"), ("month", "wool")]
)
def test_favourites_per_customer_or_month(spark, stored, mart, scope, in_february):
    warehouse_dir = stored(
        market_with_two_members_per_dimension()
        .fact()
        .fact(created=None)
        .fact(product=2, created="2024-02-01")
    )
    status = rebuild_mart(
        spark, warehouse_dir, mart.location, ReportShape(favourites_per=scope)
    )
    actual = collect_sorted(
        mart.current().read(MART), "report_period", "top_product_category"
    )
    assert actual == [("2024-01", "toys"), ("2024-02", in_february)]
    assert status.rejected == 1


def test_constraint_violations_reject_rows_or_fail_refresh(spark, stored, mart):
    market = (
        minimal_market()
        .customer(2, "Bob", address=None)
        .product(2, price="9999999999999.99")
    )
    market.fact().fact(customer=2).fact(product=2, created="2024-03-01").fact(
        product=2, created="2024-03-02"
    )
    warehouse_dir = stored(market)
    with pytest.raises(MartConstraintError, match="2 rows"):
        rebuild_mart(
            spark, warehouse_dir, mart.location, rules=RefreshRules(on_violation="fail")
        )
    assert mart.current().number == 0

    status = rebuild_mart(spark, warehouse_dir, mart.location)
    assert (status.inserted, status.rejected) == (1, 2)
    assert collect_sorted(
        mart.current().read(MART_REJECTS), "customer_id", "inline(violations)"
    ) == [
        (1, "avg_price_order", "overflow"),
        (1, "customer_money", "overflow"),
        (2, "customer_address", "null"),
    ]
    assert max(
        collect_sorted(read_report_with_rejects(mart.current()), "customer_money")
    ) == (Decimal("19999999999999.98"),)

    valid_df = mart.current().read(MART)
    with pytest.raises(MartConstraintError, match="repeat an id"):
        validate_mart(valid_df.union(valid_df))
    with pytest.raises(MartConstraintError, match="lacks"):
        validate_mart(valid_df.withColumn("customer_email", F.lit(None)))


def test_changed_orders_excludes_timestamp_at_midnight_of_watermark_date(spark, stored):
    market = minimal_market().logged("2024-01-02").logged("2023-06-01")
    market.fact(stamp="2024-01-02 00:00:00").fact(stamp="2024-01-02 00:00:00.000001")
    assert collect_sorted(changed_orders(spark, stored(market)), "order_id") == [(2,)]


def test_refresh_upserts_months_without_double_counting_orders(spark, stored, mart):
    market = (
        market_with_two_members_per_dimension()
        .fact()
        .fact(created="2024-02-01")
        .fact(customer=2)
    )
    rebuild_mart(spark, stored(market), mart.location)
    original_ids = collect_sorted(mart.current().read(MART), *MART.key, "id")
    for created in ("2024-02-02", "2024-02-03", "2024-03-01"):
        market.fact(product=2, created=created, stamp="2024-03-02 10:00")

    status = refresh_mart(spark, stored(market), mart.location)
    mart_df = mart.current().read_with_actions(MART)
    assert collect_sorted(
        mart_df,
        *MART.key,
        "count_order",
        "customer_money",
        "top_product_category",
        "action",
    ) == [
        (1, "2024-01", 1, Decimal(10), "wool", "updated"),
        (1, "2024-02", 3, Decimal(70), "wool", "updated"),
        (1, "2024-03", 1, Decimal(30), "wool", "inserted"),
        (2, "2024-01", 1, Decimal(10), "toys", "kept"),
    ]
    assert (
        collect_sorted(mart_df.where("action <> 'inserted'"), *MART.key, "id")
        == original_ids
    )
    assert (status.changed_orders, status.affected_customers) == (3, 1)
    assert status.logged_date == date(
        2023, 1, 1
    ), "by default only the dimensions' stamps move the mark"


def test_refresh_writes_only_affected_customers_until_compaction(
    spark, stored, mart, file_by_file, monkeypatch
):
    monkeypatch.setattr(rewrites, "MOST_LAYERS", 3)
    market = minimal_market().fact()
    for customer_id in range(2, 101):
        market.customer(customer_id).fact(customer_id)
    rebuild_mart(spark, stored(market), mart.location)
    original_ids = collect_sorted(mart.current().read(MART), "customer_id", "id")
    write_counts = []
    for day in (1, 2, 3):
        for customer_id in range(5, 101, 10 * day):
            market.fact(customer_id, stamp=f"2024-03-0{day}")
        status = refresh_mart(
            spark, stored(market), mart.location, RefreshRules(mark_from="all")
        )
        write_counts.append((status.updated, mart.current().read_written(MART).count()))
        assert (
            collect_sorted(mart.current().read(MART), "customer_id", "id")
            == original_ids
        )
        assert mart.current().read(MART).agg(F.sum("count_order")).first()[0] == len(
            market.rows[FACTS]
        )
    assert write_counts == [(10, 10), (5, 5), (4, 100)]
    assert len(mart.current().layers(MART)) == 1


def test_catalog_tables_expose_only_published_releases(spark, stored, mart, tmp_path):
    market = minimal_market().fact()
    warehouse = Store(spark, str(tmp_path / "a, b"))
    warehouse.seed(stored(market), WAREHOUSE_TABLES)
    name_tables(spark, warehouse.location, mart.location, "shop")
    assert spark.table("shop.f_order").dtypes == warehouse.current().read(FACTS).dtypes
    assert spark.table("shop.customer_report_datamart").count() == 0

    rebuild_mart(spark, warehouse.location, mart.location)
    refresh = MartRefresh(
        mart, Warehouse.at(spark, stored(market.fact(stamp="2024-03-02")))
    )
    refresh.write_changes()
    assert collect_sorted(
        spark.table("shop.customer_report_datamart"), "count_order"
    ) == [(1,)]
    refresh.log_and_publish()
    assert collect_sorted(
        spark.table("shop.customer_report_datamart"), "count_order"
    ) == [(2,)]
    assert spark.table("shop.load_dates").count() == 2


def test_nightly_refreshes_advance_watermark_and_preserve_ids(spark, stored):
    market = (
        market_with_two_members_per_dimension()
        .customer(3, "Cy", address=None)
        .logged("2024-12-24")
    )
    market.fact().fact(2, product=2, craftsman=2).fact(
        3, product=2, craftsman=2
    ).source_customer(1)
    market.source_customer(2, "Bob").source_order(1, created="2024-01-31").source_order(
        2, 2, created="2025-02-01"
    )
    snapshots_df = mart_refresh_two_nights(spark, stored(market))
    assert collect_sorted(
        snapshots_df,
        "night",
        "customer_id",
        "report_period",
        "count_order",
        "recomputed",
        "string(mark)",
    ) == [
        (0, 1, "2024-01", 1, True, "2024-12-24"),
        (0, 2, "2024-01", 1, True, "2024-12-24"),
        (0, 3, "2024-01", 1, True, "2024-12-24"),
        (1, 1, "2024-01", 2, True, "2025-03-01"),
        (1, 2, "2024-01", 1, False, "2025-03-01"),
        (1, 3, "2024-01", 1, False, "2025-03-01"),
        # Ann is recomputed because her load timestamps from night 1 are after midnight on the watermark date.
        (2, 1, "2024-01", 2, True, "2025-03-02"),
        (2, 2, "2024-01", 1, True, "2025-03-02"),
        (2, 2, "2025-02", 1, True, "2025-03-02"),
        (2, 3, "2024-01", 1, False, "2025-03-02"),
    ]
    ids = set(collect_sorted(snapshots_df, "customer_id", "report_period", "id"))
    assert (
        len(ids) == len({row_id for *_, row_id in ids}) == 4
        and (3, "2024-01", None) in ids
    )


def test_audit_detects_drift_not_reflected_in_load_timestamps(spark, stored, mart):
    market = (
        market_with_two_members_per_dimension()
        .fact()
        .fact(product=2)
        .fact(created=None)
        .fact(customer=2)
        .fact(created="2024-02-01")
    )
    rebuild_mart(spark, stored(market), mart.location, ReportShape(keep_ties=True))
    market.rows[FACTS].pop()
    drift_df = audit_mart(
        spark, stored(market.fact(customer=2).fact(created="2024-03-01")), mart.location
    )
    assert collect_sorted(drift_df, *MART.key, "drift") == [
        (1, "2024-02", "surplus"),
        (1, "2024-03", "missing"),
        (2, "2024-01", "differs"),
    ]


def test_watermark_can_track_facts_and_does_not_advance_without_changes(
    spark, stored, mart
):
    warehouse_dir = stored(minimal_market().fact(stamp="2024-03-02"))
    rules = RefreshRules(mark_from="all")
    first, second = (
        refresh_mart(spark, warehouse_dir, mart.location, rules) for _ in range(2)
    )
    assert (first.inserted, second.changed_orders) == (1, 0)
    assert collect_sorted(mart.current().read_with_actions(MART), "action") == [
        ("kept",)
    ]
    assert collect_sorted(mart.current().read(LOAD_LOG)) == [
        (1, date(2024, 3, 2)),
        (2, date(2024, 3, 2)),
    ]
    assert rebuild_mart(
        spark, warehouse_dir, mart.location, rules=rules
    ).logged_date == date(2024, 3, 2)


def test_refresh_ignores_watermark_when_mart_is_missing(spark, stored, mart):
    warehouse_dir = stored(minimal_market().fact().logged("2024-12-24"))
    mart.seed(warehouse_dir, [LOAD_LOG])
    assert refresh_mart(spark, warehouse_dir, mart.location).inserted == 1


def test_exact_watermark_avoids_reprocessing_same_day(spark, stored, mart):
    market = (
        minimal_market().customer(2, stamp="2024-03-02 03:00").fact().fact(customer=2)
    )
    rebuild_mart(spark, stored(market), mart.location)
    warehouse_dir = stored(
        market.customer(3, stamp="2024-03-02 03:00:00.000001").fact(customer=3)
    )
    assert (
        refresh_mart(
            spark, warehouse_dir, mart.location, RefreshRules(exact_mark=True)
        ).changed_orders
        == 1
    )
    assert refresh_mart(spark, warehouse_dir, mart.location).changed_orders == 2


def test_fact_only_change_does_not_rewind_exact_watermark(spark, stored, mart):
    market = (
        market_with_two_members_per_dimension()
        .logged("2024-12-24")
        .fact(stamp="2024-12-30")
        .fact(customer=2, stamp="2024-06-01")
    )
    warehouse_dir = stored(market)
    take_over_log(spark, warehouse_dir, warehouse_dir, mart.location)
    for _ in range(2):
        status = refresh_mart(
            spark, warehouse_dir, mart.location, RefreshRules(exact_mark=True)
        )
        assert (status.previous_mark, status.affected_customers) == (
            date(2024, 12, 24),
            1,
        )


def test_rebuild_logs_latest_load_date_of_dimension_rows_with_orders(
    spark, stored, mart
):
    market = (
        minimal_market()
        .customer(2, None, "2024-05-05 23:30")
        .product(2, stamp="2024-09-09")
    )
    warehouse_dir = stored(
        market.fact(stamp="2024-12-12").fact(customer=2).fact(customer=9, product=2)
    )
    assert rebuild_mart(spark, warehouse_dir, mart.location).logged_date == date(
        2024, 5, 5
    )


@pytest.mark.parametrize(
    "shape", [ReportShape(), ReportShape(keep_ties=True, favourites_per="month")]
)
def test_restarted_refresh_matches_full_rebuild(
    spark, odd_dir, mart, shape, file_by_file
):
    before = take_over_log(spark, odd_dir, odd_dir, mart.location, shape)
    MartRefresh(mart, Warehouse.at(spark, odd_dir)).write_changes()
    assert mart.current().tables == before.tables
    refresh_mart(spark, odd_dir, mart.location)
    refreshed = mart.current()
    assert refreshed.read(LOAD_LOG).count() == before.read(LOAD_LOG).count() + 1
    rebuild_mart(spark, odd_dir, mart.location, shape)
    columns = [*MART.version_columns, "string(violations)"]
    assert collect_sorted(
        read_report_with_rejects(refreshed), *columns
    ) == collect_sorted(read_report_with_rejects(mart.current()), *columns)


def test_backfill_overwrites_only_requested_month_partitions(spark, stored, mart):
    original_market = (
        minimal_market()
        .fact(created="2023-11-30")
        .fact(created="2023-12-01")
        .fact(created="2024-01-31")
    )
    before = store_figures(spark, stored(original_market), mart.location)
    corrected_dir = stored(
        minimal_market()
        .fact(created="2024-01-01")
        .fact(created="2024-01-31")
        .fact(created="2024-02-01")
    )
    for _ in range(2):
        after = backfill_figures(
            spark, corrected_dir, mart.location, "2023-12", "2024-01"
        )
        assert collect_sorted(
            after.read(MONTHLY_METRICS), "report_period", "count_order"
        ) == [("2023-11", 1), ("2024-01", 2)]
        assert after.folders(MONTHLY_METRICS, ["2023-11"]) == before.folders(
            MONTHLY_METRICS, ["2023-11"]
        )
    with pytest.raises(ValueError, match="after the last"):
        backfill_figures(spark, corrected_dir, mart.location, "2024-02", "2024-01")
