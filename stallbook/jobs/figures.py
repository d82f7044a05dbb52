"""Materialized monthly metrics, with independent backfills for any range of months."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import shift_month
from stallbook.plans.changes import is_after_watermark
from stallbook.plans.report import known_figures
from stallbook.plans.star import Warehouse
from stallbook.sources.layout import rebalance_by_month
from stallbook.sources.releases import Release, Store, open_tables, publish_table
from stallbook.sources.tables import MONTHLY_METRICS


def store_figures(
    spark: SparkSession,
    warehouse_dir: str,
    figures_dir: str,
    loaded_by: date | None = None,
) -> Release:
    """Rebuild all monthly metrics. If `loaded_by` is set, use only facts loaded up to the start of that day."""
    warehouse = Warehouse.at(spark, warehouse_dir).dated()
    if loaded_by:
        warehouse = warehouse.where(~is_after_watermark(loaded_by))
    return publish_table(spark, figures_dir, MONTHLY_METRICS, known_figures(warehouse))


def backfill_figures(
    spark: SparkSession, warehouse_dir: str, figures_dir: str, first: str, last: str
) -> Release:
    """Recompute metrics for the months `first` to `last` (yyyy-MM, inclusive) from all their orders.

    Facts for other months are not read, and their stored metrics are not rewritten.
    No load log is modified.
    """
    start, end = (datetime.strptime(month, "%Y-%m").date() for month in (first, last))
    if start > end:
        raise ValueError(f"The first month, {first}, lies after the last, {last}.")
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    months = [f"{shift_month(start, offset):%Y-%m}" for offset in range(month_diff + 1)]

    in_range = F.col("order_created_date").between(start, F.last_day(F.lit(end)))
    rebuilt_df = known_figures(
        Warehouse.of(open_tables(spark, warehouse_dir), months).where(in_range)
    )
    draft = Store(spark, figures_dir).draft()
    draft.create_missing(MONTHLY_METRICS)
    # Empty unless the metrics were seeded from a directory that is not partitioned by month.
    other_months_df = draft.read(MONTHLY_METRICS, months=()).where(
        ~F.col("report_period").isin(months)
    )
    draft.take(MONTHLY_METRICS, draft.folders(MONTHLY_METRICS, months))
    draft.add(
        MONTHLY_METRICS,
        rebalance_by_month(rebuilt_df.union(other_months_df), MONTHLY_METRICS),
    )
    return draft.publish()
