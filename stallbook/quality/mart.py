"""Data quality checks on the rows the customer report would write to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import sum_amount
from stallbook.operators.ranking import count_most_frequent
from stallbook.plans.report import money_metrics, constraint_violations
from stallbook.plans.star import Warehouse
from stallbook.sources.tables import MART


def check_mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, month and column with a `null` or `overflow` mart constraint violation.

    A null category is a violation even if it only ties for the customer's top category.
    """
    warehouse = Warehouse.at(spark, data_dir)
    sales = warehouse.sales(
        "customer_id", "month", "product_price", "product_type", shared=True
    )
    top_category_flags = (
        sales.groupBy("customer_id", "product_type")
        .count()
        .groupBy("customer_id")
        .agg(
            F.max("count").alias("most"),
            F.expr("max(count) FILTER (WHERE product_type IS NULL) AS untyped"),
        )
        .selectExpr(
            "customer_id", "if(untyped = most, NULL, 'known') AS top_product_category"
        )
    )
    report = (
        sales.groupBy("customer_id", "month")
        .agg(*money_metrics(sum_amount("product_price"), F.count("product_price")))
        .withColumn("report_period", report_period("month"))
        .join(top_category_flags, "customer_id")
        .join(warehouse.customers, "customer_id")
    )
    columns_to_check = [name for name in MART.version_columns if name in report.columns]
    return report.select(
        "customer_id",
        "report_period",
        F.inline(constraint_violations(columns_to_check)),
    )


def check_report_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-months duplicated in the mart when ties are kept, with the overcounted spend."""
    warehouse = Warehouse.at(spark, data_dir)
    sales = warehouse.sales(
        "customer_id",
        "month",
        "product_price",
        "product_type",
        "craftsman_id",
        shared=True,
    )
    category_ties = count_most_frequent(
        sales, ["customer_id"], "product_type", "tied_categories"
    )
    craftsman_ties = count_most_frequent(
        sales, ["customer_id"], "craftsman_id", "tied_craftsmen"
    )
    duplicated_customers = warehouse.of_known_customers(
        category_ties.join(craftsman_ties, "customer_id")
        .withColumn("copies", F.col("tied_categories") * F.col("tied_craftsmen"))
        .where("copies > 1")
    )
    spend = (
        sales.where("month IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(sum_amount("product_price").alias("money"))
    )
    return spend.join(duplicated_customers, "customer_id").select(
        "customer_id",
        report_period("month").alias("report_period"),
        "tied_categories",
        "tied_craftsmen",
        "copies",
        (F.col("money") * (F.col("copies") - 1))
        .cast("decimal(30,2)")
        .alias("overcounted_money"),
    )
