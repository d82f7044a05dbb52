"""Reconcile a stored mart against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import sum_amount
from stallbook.jobs.mart import read_report_with_rejects
from stallbook.plans.report import count_status
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import DONE, MART

CONTROL_TOTALS = ("count_order", "count_order_done", "customer_money")


def audit_mart(spark: SparkSession, warehouse_dir: str, mart_dir: str) -> DataFrame:
    """Find the customer-months where the stored report has drifted from the warehouse.

    A refresh relies on load timestamps, so it misses rows that were repaired or arrived with a timestamp
    before the watermark. This audit compares control totals instead. `drift` is `missing` if the report
    lacks the month, `surplus` if the warehouse lacks it, and `differs` otherwise. Rejected rows count
    as reported.
    """
    warehouse = Warehouse.at(spark, warehouse_dir).dated()
    actual_df = warehouse.of_known_customers(
        warehouse.sales("customer_id", "month", "order_status", "product_price")
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("count_order"),
            count_status(DONE),
            sum_amount("product_price").alias("customer_money"),
        )
    )
    totals = F.struct(*CONTROL_TOTALS)
    actual_df = actual_df.select(
        "customer_id",
        report_period("month").alias("report_period"),
        totals.alias("actual"),
    )
    # Deduplicate, because a mart that keeps ties repeats a customer-month with identical totals.
    stored_df = (
        read_report_with_rejects(open_tables(spark, mart_dir))
        .select(*MART.key, totals.alias("stored"))
        .dropna()
        .distinct()
    )
    return (
        stored_df.join(actual_df, list(MART.key), "full")
        .where("stored IS DISTINCT FROM actual")
        .selectExpr(
            *MART.key,
            "CASE WHEN stored IS NULL THEN 'missing' WHEN actual IS NULL THEN 'surplus' ELSE 'differs' END AS drift",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in CONTROL_TOTALS
                for side in ("stored", "actual")
            ),
        )
    )
