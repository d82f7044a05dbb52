"""Reports on changes since the last report load and the scope of the next incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, report_period, utc_date
from stallbook.functions.money import sum_amount
from stallbook.operators.joins import lookup_join
from stallbook.plans.changes import (
    ALL_TIMESTAMP_COLUMNS,
    DIMENSION_TIMESTAMP_COLUMNS,
    INITIAL_WATERMARK,
    is_after_watermark,
    orders_changed_since,
    read_watermark,
    latest_load_timestamp,
)
from stallbook.plans.star import Warehouse, dimension_role, dimension_timestamp_column
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LOAD_LOG,
    PRODUCTS,
    LOAD_TIMESTAMP,
)

_SALE_TIMESTAMP_COLUMNS = (
    LOAD_TIMESTAMP,
    dimension_timestamp_column(CRAFTSMEN),
    dimension_timestamp_column(PRODUCTS),
)


def changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders changed since the watermark, with flags showing which tables changed."""
    watermark = read_watermark(spark, data_dir)
    return orders_changed_since(
        Warehouse.at(spark, data_dir), watermark, "order_id", "customer_id", "month"
    ).select(
        "order_id",
        "customer_id",
        report_period("month").alias("report_period"),
        is_after_watermark(watermark).alias("fact_changed"),
        *(
            is_after_watermark(watermark, dimension_timestamp_column(dimension)).alias(
                f"{dimension_role(dimension)}_changed"
            )
            for dimension in DIMENSIONS
        ),
        latest_load_timestamp().alias("changed_at"),
    )


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the watermark and pending changes, so a scheduler can tell if a refresh is due.

    `next_mark` is the watermark date a refresh would log based on the dimension load timestamps.
    `newest_change` is the latest fact or dimension load timestamp. Both are null if nothing has changed.
    """
    watermark = read_watermark(spark, data_dir)
    return orders_changed_since(
        Warehouse.at(spark, data_dir), watermark, "customer_id", "month"
    ).agg(
        F.lit(watermark).alias("mark"),
        F.count("*").alias("changed_orders"),
        F.count_distinct("customer_id").alias("affected_customers"),
        report_period(F.min("month")).alias("oldest_period"),
        utc_date(F.max(F.greatest(*DIMENSION_TIMESTAMP_COLUMNS))).alias("next_mark"),
        F.max(latest_load_timestamp()).alias("newest_change"),
    )


def classify_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with changed orders, flagging those new to the report and counting new months.

    An order counts as reported if its fact row was loaded at or before the watermark.
    """
    watermark = read_watermark(spark, data_dir)
    warehouse = Warehouse.at(spark, data_dir)
    customer_changes = (
        warehouse.sales("customer_id", "month", *_SALE_TIMESTAMP_COLUMNS)
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(
                is_after_watermark(watermark, F.greatest(*_SALE_TIMESTAMP_COLUMNS))
            ).alias("changed"),
            F.bool_and(is_after_watermark(watermark)).alias("unreported"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("changed").alias("changed"),
            F.bool_and("unreported").alias("is_new"),
            F.count_if(F.col("unreported") & F.isnotnull("month")).alias("new_months"),
        )
    )
    # If the customer's dimension row changed, all of their orders count as changed.
    changed_order_count = F.when(
        is_after_watermark(watermark), F.col("orders")
    ).otherwise(F.col("changed"))
    return (
        customer_changes.join(warehouse.customers, "customer_id")
        .select(
            "customer_id",
            changed_order_count.alias("changed_orders"),
            "is_new",
            "new_months",
        )
        .where("changed_orders > 0")
    )


def affected_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full order history of each customer with a changed order, one row per order.

    This is the input to an incremental refresh.
    """
    watermark = read_watermark(spark, data_dir)
    warehouse = Warehouse.at(spark, data_dir)
    affected_customers = (
        orders_changed_since(warehouse, watermark, "customer_id")
        .select("customer_id", dimension_timestamp_column(CUSTOMERS))
        .distinct()
    )
    output_columns = [
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_type",
        "product_price",
        "order_status",
    ]
    return (
        warehouse.joined(stash(affected_customers), "customer_id")
        .sales(*output_columns, "month", "days", *ALL_TIMESTAMP_COLUMNS)
        .select(
            *output_columns,
            report_period("month").alias("report_period"),
            F.col("days").alias("diff_order_date"),
            is_after_watermark(watermark, latest_load_timestamp()).alias("changed"),
        )
    )


def mart_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new totals for customer-months added or restated by facts loaded since the watermark."""
    warehouse = Warehouse.at(spark, data_dir).dated()
    is_new = is_after_watermark(read_watermark(spark, data_dir))
    first_month = month_start(F.min("order_created_date")).alias("reopened_from")
    affected_customers = stash(
        warehouse.facts.where(is_new).groupBy("customer_id").agg(first_month)
    )
    filtered_warehouse = warehouse.joined(affected_customers, "customer_id").where(
        "order_created_date >= reopened_from"
    )
    monthly_totals = (
        filtered_warehouse.sales(
            "customer_id", "month", "product_price", LOAD_TIMESTAMP
        )
        .groupBy("customer_id", "month")
        .agg(
            F.count_if(~is_new).alias("old_count"),
            F.count("*").alias("new_count"),
            sum_amount(F.when(~is_new, F.col("product_price"))).alias("old_money"),
            sum_amount("product_price").alias("new_money"),
        )
    )
    return warehouse.of_known_customers(
        monthly_totals.where("old_count <> new_count")
    ).select(
        "customer_id",
        report_period("month").alias("report_period"),
        F.when(F.col("old_count") == 0, "added").otherwise("restated").alias("change"),
        "old_count",
        "new_count",
        "old_money",
        "new_money",
    )


def late_arrivals_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the maximum lag of the facts loaded between each logged watermark and the next.

    `late_facts` counts late-arriving facts: those created before the watermark's month, which
    reopen a closed reporting period.
    """
    tables = open_tables(spark, data_dir)
    watermarks = (
        tables.read(LOAD_LOG).select(F.col(LOAD_TIMESTAMP).alias("mark")).distinct()
    )
    # Expand to one row per calendar day so the watermark lookup is an equi-join. The date range
    # also bounds the window and broadcast sizes, regardless of load log and fact row counts.
    effective_days = F.coalesce(
        F.datediff(F.lead("mark").over(Window.orderBy("mark")), "mark"), F.lit(1)
    )
    calendar = (
        watermarks.withColumn("days", effective_days)
        .withColumn("elapsed", F.expr("explode(sequence(0, days - 1))"))
        .selectExpr("mark", "mark + elapsed AS day")
    )
    # A fact loaded exactly at midnight belongs to the previous day.
    load_date = utc_date(F.timestamp_micros(F.unix_micros(LOAD_TIMESTAMP) - 1))
    facts = tables.read(FACTS).withColumn(
        "day", F.least(load_date, watermarks.agg(F.max("mark")).scalar())
    )
    return (
        lookup_join(facts, F.broadcast(calendar), "day", "left")
        .withColumns(
            {
                "mark_date": F.coalesce("mark", F.lit(INITIAL_WATERMARK)),
                "month": month_start("order_created_date"),
            }
        )
        .groupBy("mark_date")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("month").alias("months_touched"),
            F.count_if(F.col("month") < month_start("mark_date")).alias("late_facts"),
            F.max(F.datediff(utc_date(LOAD_TIMESTAMP), "order_created_date")).alias(
                "max_lag_days"
            ),
        )
    )
