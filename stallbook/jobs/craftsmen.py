"""Monthly craftsman report, the counterpart of the customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import craftsman_net_revenue, platform_fee, sum_amount
from stallbook.operators.medians import aggregate_with_median
from stallbook.plans.report import METRIC_INPUT_COLUMNS, MEDIAN_COLUMN, top_categories
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import Release, publish_table
from stallbook.sources.tables import BIGINT, DAYS, DONE, TEXT, TOTAL, Table

CRAFTSMAN_MART = Table(
    "craftsman_report_datamart",
    {
        "craftsman_id": BIGINT,
        "report_period": TEXT,
        "craftsman_money": TOTAL,
        "platform_money": BIGINT,
        "count_order": BIGINT,
        "customers": BIGINT,
        "count_order_done": BIGINT,
        "median_time_order_completed": DAYS,
        "top_product_category": TEXT,
    },
    monthly_by="report_period",
)


def craftsman_report(warehouse: Warehouse) -> DataFrame:
    """Compute net revenue, order and customer counts, median completion time and top category per craftsman and month."""
    group_columns = ["craftsman_id", "month"]
    orders_df = warehouse.dated().orders(
        *METRIC_INPUT_COLUMNS, "craftsman_id", "product_type", shared=True
    )
    measures_df = orders_df.selectExpr(
        *group_columns,
        "days",
        "1L AS orders",
        f"if(order_status = '{DONE}', 1L, 0L) AS done",
        "product_price AS money",
    )
    metrics_df = aggregate_with_median(
        warehouse.skew.hot(["craftsman_id"]).condense(
            measures_df, orders=F.sum, done=F.sum, money=F.sum
        ),
        group_columns,
        "days",
        "orders",
        MEDIAN_COLUMN,
        report_period("month").alias("report_period"),
        craftsman_net_revenue(sum_amount("money")).alias("craftsman_money"),
        platform_fee(sum_amount("money")).alias("platform_money"),
        F.sum("orders").alias("count_order"),
        F.sum("done").alias("count_order_done"),
    )
    customer_counts_df = orders_df.groupBy(*group_columns).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    top_category_df = top_categories(
        orders_df, group_columns, keep_ties=False
    ).withColumnRenamed("product_type", "top_product_category")
    return (
        metrics_df.join(customer_counts_df.hint("merge"), group_columns)
        .join(top_category_df.hint("merge"), group_columns)
        .select(*CRAFTSMAN_MART.columns)
    )


def rebuild_craftsman_mart(
    spark: SparkSession, warehouse_dir: str, mart_dir: str
) -> Release:
    """Rebuild the craftsman mart from all dated orders."""
    return publish_table(
        spark,
        mart_dir,
        CRAFTSMAN_MART,
        craftsman_report(Warehouse.at(spark, warehouse_dir)),
    )
