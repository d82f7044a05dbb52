"""Reports on platform turnover and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period, full_years_between
from stallbook.functions.money import unrounded_platform_fee, platform_fee, sum_amount
from stallbook.plans.star import Warehouse


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct customers, turnover and fees by month and category, with month, year and grand totals.

    Distinct counts are not additive across rollup levels, so a single window pass flags each
    customer's first row per month, per year and overall. These flags are additive, so the rollup
    only needs one input row per month and category.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    customer_totals = (
        warehouse.sales("customer_id", "month", "product_type", "product_price")
        .groupBy("customer_id", "month", "product_type")
        .agg(F.count("*").alias("orders"), sum_amount("product_price").alias("money"))
    )
    month = F.col("month")
    previous_month = F.col("previous_month")
    first_row_flags = {
        "category": F.lit(True),
        "month": ~month.eqNullSafe(previous_month),
        "year": ~F.year(month).eqNullSafe(F.year(previous_month)),
        "total": previous_month.isNull(),
    }
    monthly_category_totals = (
        warehouse.of_known_customers(customer_totals)
        .withColumn(
            "previous_month",
            F.lag(month).over(Window.partitionBy("customer_id").orderBy(month)),
        )
        .groupBy("month", "product_type")
        .agg(
            F.sum("orders").alias("orders"),
            sum_amount("money").alias("money"),
            *(
                F.count_if(flag).alias(f"new_in_{level}")
                for level, flag in first_row_flags.items()
            ),
        )
        .withColumn("year", F.date_format(month, "yyyy"))
    )

    level = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("month") == 1, "year")
        .when(F.grouping("product_type") == 1, "month")
        .otherwise("category")
    )
    rollup_totals = monthly_category_totals.rollup("year", "month", "product_type").agg(
        level.alias("level"),
        F.sum("orders").alias("count_order"),
        F.coalesce(
            *(
                F.when(level == name, F.sum(f"new_in_{name}"))
                for name in first_row_flags
            )
        ).alias("customers"),
        sum_amount("money").alias("turnover"),
    )
    return rollup_totals.select(
        "level",
        F.coalesce(report_period("month"), "year", F.lit("all")).alias("period"),
        "product_type",
        "count_order",
        "customers",
        "turnover",
        unrounded_platform_fee(F.col("turnover")).alias("platform_fee"),
    )


def platform_fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart's monthly fees (whole currency units per customer) against the unrounded 10% fee."""
    warehouse = Warehouse.at(spark, data_dir).dated()
    spend = (
        warehouse.sales("customer_id", "month", "product_price")
        .where("product_price IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(sum_amount("product_price").alias("money"))
        .withColumn("fee", platform_fee(F.col("money")))
    )
    booked_fee = F.sum("fee")
    unrounded_fee = unrounded_platform_fee(sum_amount("money"))
    return (
        warehouse.of_known_customers(spend)
        .groupBy("month")
        .agg(
            report_period("month").alias("report_period"),
            F.count("*").alias("customers"),
            booked_fee.alias("booked_fee"),
            unrounded_fee.alias("exact_fee"),
            (booked_fee - unrounded_fee).cast("decimal(26,3)").alias("gap"),
            F.count_if(F.col("fee") == 0).alias("zero_fee_customers"),
        )
        .drop("month")
    )


def spend_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and spend by category and the customer's 10-year age band at order time.

    The age band is null if the birth date is null or later than the order date.
    """
    birth_date = F.col("customer_birthday")
    order_date = F.col("order_created_date")
    age_band = F.when(
        birth_date <= order_date,
        F.floor(full_years_between(birth_date, order_date) / 10).cast("int") * 10,
    )
    return (
        Warehouse.at(spark, data_dir)
        .dated()
        .orders(
            "customer_id",
            "customer_birthday",
            "order_created_date",
            "product_type",
            "product_price",
        )
        .groupBy(age_band.alias("age_band"), "product_type")
        .agg(
            F.count("*").alias("count_order"),
            F.count_distinct("customer_id").alias("customers"),
            sum_amount("product_price").alias("customer_money"),
        )
    )
