"""Reports on customer spend, preferences and trends.

Each report pre-aggregates the facts before applying windows or joins by customer. This limits skew:
even the largest customer contributes no more rows than there are days in the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    median_days,
    month_index,
    month_start,
    report_period,
)
from stallbook.functions.money import TOTAL_TYPE, zero_if_null, sum_amount
from stallbook.operators.ordered import sum_before, with_running_aggregates
from stallbook.operators.ranking import top_n_per_group
from stallbook.plans.report import (
    known_figures,
    favourites_without_ties,
    top_categories,
    top_craftsmen,
)
from stallbook.plans.star import Warehouse
from stallbook.sources.scratch import stash

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]


def _monthly_spend(warehouse: Warehouse) -> DataFrame:
    sales = warehouse.sales(*_CUSTOMER_MONTH_KEY, "product_price")
    return sales.groupBy(*_CUSTOMER_MONTH_KEY).agg(
        sum_amount("product_price").alias("customer_money")
    )


def monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated report metrics per customer and month. Undated orders are grouped under a null period."""
    return known_figures(Warehouse.at(spark, data_dir))


def customer_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's all-time most ordered product types, including ties. Null can rank first."""
    warehouse = Warehouse.at(spark, data_dir)
    top_ranked = top_categories(
        warehouse.sales("customer_id", "product_type"), ["customer_id"], keep_ties=True
    )
    return warehouse.of_known_customers(top_ranked).withColumnRenamed(
        "category_orders", "count_product"
    )


def customer_top_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top craftsmen by all-time order count, including ties."""
    warehouse = Warehouse.at(spark, data_dir)
    top_ranked = top_craftsmen(
        warehouse.sales("customer_id", "craftsman_id"), ["customer_id"], keep_ties=True
    )
    return warehouse.of_known_customers(top_ranked).withColumnRenamed(
        "craftsman_orders", "count_craftsman_orders"
    )


def monthly_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category and craftsman per customer and month, breaking ties by the smallest value."""
    warehouse = Warehouse.at(spark, data_dir).dated()
    sales = warehouse.sales(*_CUSTOMER_MONTH_KEY, "product_type", "craftsman_id")
    return warehouse.of_known_customers(
        favourites_without_ties(sales, _CUSTOMER_MONTH_KEY, warehouse.skew)
    ).select(
        "customer_id",
        report_period("month").alias("report_period"),
        F.col("product_type").alias("top_product_category"),
        "category_orders",
        F.col("craftsman_id").alias("top_craftsman_id"),
        "craftsman_orders",
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime metrics per customer, including customers without orders.

    `median_gap_days` is the median number of days between consecutive distinct order dates.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    sales = warehouse.sales(
        "customer_id",
        "order_created_date",
        "product_price",
        "craftsman_id",
        shared=True,
    )
    lifetime_metrics = (
        sales.groupBy("customer_id", F.col("order_created_date").alias("day"))
        .agg(F.count("*").alias("orders"), sum_amount("product_price").alias("money"))
        .withColumn(
            "day_before",
            F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("count_order"),
            F.count_if(~month_start("day").eqNullSafe(month_start("day_before"))).alias(
                "active_months"
            ),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
            sum_amount("money").alias("customer_money"),
            median_days(F.datediff("day", "day_before")).alias("median_gap_days"),
        )
    )
    craftsman_counts = sales.groupBy("customer_id").agg(
        F.count_distinct("craftsman_id").alias("craftsmen")
    )
    return warehouse.customers.join(
        lifetime_metrics.join(craftsman_counts, "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("count_order", "active_months", "craftsmen")
        ),
        "first_order_date",
        "last_order_date",
        "customer_money",
        "median_gap_days",
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the share of customers with a strictly smaller value, so equal
    values get the same score. The ranks are exact.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    totals = (
        warehouse.sales("customer_id", "order_created_date", "product_price")
        .groupBy("customer_id")
        .agg(
            F.max("order_created_date").alias("last_order_date"),
            F.count("*").alias("count_order"),
            zero_if_null(sum_amount("product_price")).alias("customer_money"),
        )
    )
    customers = stash(warehouse.of_known_customers(totals))
    measures = {
        "recency_score": F.unix_date("last_order_date").cast(TOTAL_TYPE),
        "frequency_score": F.col("count_order").cast(TOTAL_TYPE),
        "money_score": F.col("customer_money"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    ranked = with_running_aggregates(
        unpivoted.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        below=sum_before("count"),
    )
    # Collect the lower bound of each score (at most 15 rows) to avoid joining the ranks back.
    thresholds = (
        ranked.withColumn("customers", customers.agg(F.count("*")).scalar())
        .groupBy("measure", F.expr("int(1 + 5 * below div customers)").alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        scores[measure] = F.when(measures[measure] >= lower_bound, score).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per customer, with month-over-month change and rolling and cumulative totals.

    The series runs from the customer's first order to their last, with missing months filled with zero.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months_to_next = F.coalesce(
        month_index(F.lead("month").over(customer_window)) - month_index("month"),
        F.lit(1),
    )
    monthly_series = (
        warehouse.of_known_customers(_monthly_spend(warehouse))
        .withColumn("months_to_next", months_to_next)
        .withColumn("idle_months", F.expr("explode(sequence(0, months_to_next - 1))"))
        .select(
            "customer_id",
            F.add_months("month", "idle_months").alias("month"),
            zero_if_null(
                F.when(F.col("idle_months") == 0, F.col("customer_money"))
            ).alias("customer_money"),
        )
    )
    spend = F.col("customer_money")
    trend_metrics = {
        "money_change": spend - F.lag(spend).over(customer_window),
        "money_3_months": F.sum(spend).over(customer_window.rowsBetween(-2, 0)),
        "money_to_date": F.sum(spend).over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return monthly_series.select(
        "customer_id",
        report_period("month").alias("report_period"),
        spend,
        *(
            amount.cast(TOTAL_TYPE).alias(name)
            for name, amount in trend_metrics.items()
        ),
    )


def top_customers_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by spend in each month, with their share of monthly turnover."""
    warehouse = Warehouse.at(spark, data_dir).dated()
    spend = (
        _monthly_spend(warehouse)
        .where("customer_money IS NOT NULL")
        .join(warehouse.customers, "customer_id")
    )
    turnover = spend.groupBy("month").agg(
        sum_amount("customer_money").cast("double").alias("turnover")
    )
    return (
        top_n_per_group(
            spend, ["month"], [F.desc("customer_money"), "customer_id"], top_n
        )
        .join(turnover, "month")
        .select(
            report_period("month").alias("report_period"),
            "position",
            "customer_id",
            "customer_name",
            "customer_money",
            F.try_divide("customer_money", "turnover").alias("share"),
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for customer cohorts defined by first order month."""
    warehouse = Warehouse.at(spark, data_dir).dated()
    cohort_activity = (
        warehouse.of_known_customers(_monthly_spend(warehouse))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_amount("customer_money").alias("customer_money"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("first_month")),
        )
    )
    return cohort_activity.select(
        report_period("first_month").alias("cohort"),
        (month_index("month") - month_index("first_month")).alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "customer_money",
    )
