"""Test reports and model outcome columns against hand-calculated results for a small synthetic dataset."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from stallbook import models, quality, reports
from tests.market import minimal_market, ware
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the test dataset. Toys cost 10 and wool 25. Ann has three dated orders, Bob two and Cy one; customer 9 has no dimension row."""
    market = (
        minimal_market()
        .customer(2, "Bob")
        .customer(3, "Cy")
        .product(2, "Hat", category="wool", price="25")
    )
    market.logged("2024-09-30").logged("2024-10-02").logged("2024-10-02")
    market.fact(
        1,
        created="2024-09-29",
        completed="2024-10-01",
        status="done",
        stamp="2024-09-30",
    )
    market.fact(1, 2, created="2024-09-30", stamp="2024-10-05 23:59")
    market.fact(
        1,
        created="2024-10-02",
        completed="2024-10-02",
        status="done",
        stamp="2024-10-02 00:01",
    )
    market.fact(
        2,
        2,
        created="2024-09-29",
        completed="2024-09-28",
        status="done",
        stamp="2024-10-01",
    )
    market.fact(
        2,
        2,
        created="2024-09-30",
        completed="2024-10-02",
        status="Done",
        stamp="2024-10-02",
    )
    market.fact(3, created="2024-10-02", stamp="2024-10-03")
    market.fact(9, created="2024-09-30", stamp="2024-10-03")
    market.fact(3, created=None, stamp="2024-09-01")

    market.source_customer(1).source_order(
        1, created="2024-09-29", completed="2024-10-01", status="done"
    )
    market.source_order(2, created="2024-10-02").source_order(3, created="2024-09-30")
    market.source_order(
        4, product=ware("Hat", "25"), created="2024-09-30"
    ).source_order(5, 7, created="2024-09-29")
    return market.write(tmp_path_factory.mktemp("market"))


def test_rfm_scores(spark, folder):
    scores_df = reports.customer_rfm_scores(spark, folder)
    actual = collect_sorted(
        scores_df,
        "customer_id",
        "customer_money",
        "recency_score",
        "frequency_score",
        "money_score",
    )
    assert actual == [(1, 45, 2, 4, 2), (2, 50, 1, 2, 4), (3, 10, 2, 1, 1)]


def test_revenue_rollup(spark, folder):
    assert collect_sorted(reports.platform_revenue_rollup(spark, folder)) == [
        ("category", "2024-09", "toys", 1, 1, 10, 1),
        ("category", "2024-09", "wool", 3, 2, 75, Decimal("7.5")),
        ("category", "2024-10", "toys", 2, 2, 20, 2),
        ("month", "2024-09", None, 4, 2, 85, Decimal("8.5")),
        ("month", "2024-10", None, 2, 2, 20, 2),
        ("total", "all", None, 6, 3, 105, Decimal("10.5")),
        ("year", "2024", None, 6, 3, 105, Decimal("10.5")),
    ]


def test_cohort_retention(spark, folder):
    actual = collect_sorted(reports.cohort_retention(spark, folder))
    assert actual == [
        ("2024-09", 0, 2, 2, 1.0, 85),
        ("2024-09", 1, 2, 1, 0.5, 10),
        ("2024-10", 0, 1, 1, 1.0, 10),
    ]


def test_open_backlog(spark, folder):
    assert collect_sorted(reports.open_order_backlog(spark, folder)) == [
        (date(2024, 9, 29), 1, 0, 1, 10),
        (date(2024, 9, 30), 2, 0, 3, 60),
        (date(2024, 10, 1), 0, 1, 2, 50),
        (date(2024, 10, 2), 2, 2, 2, 35),
    ]


def test_late_arrivals(spark, folder):
    assert collect_sorted(reports.late_arrivals_by_refresh(spark, folder)) == [
        (date(1900, 1, 1), 2, 2, 1, 0, 1),
        (date(2024, 9, 30), 2, 1, 1, 0, 2),
        (date(2024, 10, 2), 4, 3, 2, 2, 5),
    ]


def test_source_to_warehouse_reconciliation(spark, folder):
    actual = collect_sorted(quality.reconcile_source_to_warehouse(spark, folder))
    assert actual == [
        (1, 1, "current"),
        (2, 1, "differs"),
        (3, 0, "missing"),
        (4, 1, "current"),
        (5, 0, "missing"),
    ]


def test_model_outputs_include_observed_outcomes(spark, folder):
    completion_days = collect_sorted(
        models.completion_time_model(spark, folder), "order_id", "actual_days"
    )
    assert completion_days == [
        (1, 2),
        (2, None),
        (3, 0),
        (4, None),
        (5, None),
        (6, None),
        (7, None),
    ]
    repeat_labels = collect_sorted(
        models.repeat_purchase_model(spark, folder), "customer_id", "ordered_again"
    )
    assert repeat_labels == [(1, True), (2, False), (9, False)]
    october_df = models.category_demand_forecast(spark, folder).where(
        "report_period = '2024-10'"
    )
    assert collect_sorted(october_df, "category", "actual_orders") == [
        ("toys", 2),
        ("wool", 0),
    ]
    recency = collect_sorted(
        models.customer_segments(spark, folder), "customer_id", "recency_days"
    )
    assert recency == [(1, 91), (2, 93), (3, 91), (9, 93)]
