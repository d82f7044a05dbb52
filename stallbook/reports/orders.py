"""Reports on order details, backlog and status transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    median_days,
    report_period,
    utc_date,
    full_years_between,
)
from stallbook.functions.keys import is_complete_key
from stallbook.functions.money import zero_if_null, sum_amount
from stallbook.operators.ordered import collapse_runs
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import FACTS, STAGED_FACTS, LOAD_TIMESTAMP


def order_details(
    spark: SparkSession, data_dir: str, age_on: date = date(2025, 2, 28)
) -> DataFrame:
    """Return denormalized orders with their report period, days to completion and customer age as of `age_on`."""
    party_columns = ["customer_id", "customer_name", "craftsman_id", "craftsman_name"]
    output_columns = [
        "order_id",
        *party_columns,
        "product_id",
        "product_type",
        "product_price",
        "order_status",
    ]
    orders = Warehouse.at(spark, data_dir).orders(
        *output_columns, "month", "days", "customer_birthday"
    )
    return orders.select(
        *output_columns,
        report_period("month").alias("report_period"),
        F.col("days").alias("diff_order_date"),
        full_years_between("customer_birthday", F.lit(age_on)).alias("customer_age"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of open orders at the end of each day, including days with no activity.

    An order is open from its creation date through the day before its completion, regardless of status.
    Orders completed before they were created are excluded. The series ends on the latest creation date.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    order_intervals = (
        warehouse.where(
            "order_completion_date IS NULL OR order_completion_date >= order_created_date"
        )
        .orders("order_created_date", "order_completion_date", "product_price")
        .groupBy(
            F.col("order_created_date").alias("start"),
            F.col("order_completion_date").alias("stop"),
        )
        .agg(F.count("*").alias("orders"), sum_amount("product_price").alias("money"))
    )
    daily_deltas = (
        order_intervals.selectExpr(
            "stack(2, start, orders, 0L, money, stop, 0L, orders, -money)"
        )
        .toDF("day", "opened", "completed", "money")
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "completed", "money")))
    )

    # There is now at most one row per calendar day, so an unpartitioned window is safe.
    date_window = Window.orderBy("day")
    balances = daily_deltas.select(
        F.col("day").alias("busy_day"),
        "opened",
        "completed",
        F.sum(F.col("opened") - F.col("completed"))
        .over(date_window)
        .alias("open_orders"),
        zero_if_null(F.sum("money").over(date_window)).alias("open_money"),
        F.lead("day").over(date_window).alias("next_busy_day"),
        F.max(F.when(F.col("opened") > 0, F.col("day")))
        .over(Window.partitionBy())
        .alias("last_day"),
    )
    return (
        balances.where("busy_day <= last_day")
        .withColumn("holds_until", F.expr("least(next_busy_day - 1, last_day)"))
        .withColumn(
            "quiet_days",
            F.expr("explode(sequence(0, datediff(holds_until, busy_day)))"),
        )
        .selectExpr(
            "busy_day + quiet_days AS day",
            "if(quiet_days = 0, opened, 0) AS opened",
            "if(quiet_days = 0, completed, 0) AS completed",
            "open_orders",
            "open_money",
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions of staged orders, with the median days spent in the previous status.

    If an order has several statuses in one batch, the greatest in byte order is used.
    """
    staged_facts = (
        open_tables(spark, data_dir)
        .read(STAGED_FACTS)
        .where(is_complete_key([*FACTS.key, "order_status"]))
    )
    return (
        collapse_runs(staged_facts, FACTS.key, LOAD_TIMESTAMP, "order_status")
        .where("until IS NOT NULL")
        .groupBy(
            F.col("order_status").alias("from_status"),
            F.col("next_value").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            median_days(F.datediff(utc_date("until"), utc_date("since"))).alias(
                "median_days"
            ),
        )
    )
