"""Dashboard metrics computed from small, mergeable sketches and histograms to avoid shuffling fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import month_index, report_period
from stallbook.plans.star import Warehouse, dimension_role
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import DIMENSIONS, FACTS, PRODUCTS

# 2^14 registers give a standard error of 0.8%; low cardinalities are nearly exact.
HLL_PRECISION = 14

PERCENTILES = (50, 90, 99)

# Each bucket (`lane`) has a sketch that tracks 3,000 IDs and reports the top 1,000. This bounds the error
# at 0.2% of the total row count, so a 0.75% threshold keeps all IDs above 1% and none below 0.5%.
SKETCH_LANES = 256
TRACKED_IDS = 3_000
REPORTED_IDS = 1_000
DOMINANT_SHARE = 0.0075


def _read_orders_with_category_and_month(
    spark: SparkSession, data_dir: str, extra_column: str
) -> DataFrame:
    return (
        Warehouse.at(spark, data_dir, [PRODUCTS])
        .dated()
        .orders("product_type", "month", extra_column)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category for each month and its trailing 12-month window.

    A single scan of the facts builds monthly HyperLogLog sketches, which are unioned over the window.
    """
    monthly_sketches = (
        _read_orders_with_category_and_month(spark, data_dir, "customer_id")
        .groupBy("product_type", "month")
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )
    trailing_year_window = (
        Window.partitionBy("product_type")
        .orderBy(month_index("month"))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "product_type",
        report_period("month").alias("report_period"),
        "count_order",
        F.hll_sketch_estimate("sketch").alias("customers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("customers_12_months"),
    )


def approx_completion_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 days to completion per category and month.

    Durations have low cardinality, so a histogram is as small as a quantile sketch and gives exact results.
    """
    group_window = Window.partitionBy("product_type", "month")
    histogram = (
        _read_orders_with_category_and_month(spark, data_dir, "days")
        .where("days IS NOT NULL")
        .groupBy("product_type", "month", "days")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(group_window.orderBy("days")),
                "orders": F.sum("count").over(group_window),
            }
        )
    )
    return histogram.groupBy(
        "product_type", report_period("month").alias("report_period")
    ).agg(
        F.sum("count").alias("count_order"),
        *(
            F.expr(
                f"min(days) FILTER (WHERE 100 * up_to >= {percentile} * orders) AS p{percentile}_days"
            )
            for percentile in PERCENTILES
        ),
    )


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products that each account for about 1% or more of all facts.

    A single scan builds frequent-item sketches. They are merged in buckets by partition ID, so no
    single task has to merge all of them.
    """
    facts = open_tables(spark, data_dir).read(FACTS)
    roles = [dimension_role(table) for table in DIMENSIONS]
    sketches = facts.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_LANES)).alias("lane")
    ).agg(
        *(
            F.expr(f"approx_top_k({role}_id, {REPORTED_IDS}, {TRACKED_IDS}) AS {role}")
            for role in roles
        )
    )
    return (
        sketches.unpivot([], roles, "dimension", "frequent")
        .select("dimension", F.inline("frequent"))
        .groupBy("dimension", F.col("item").alias("id"))
        .agg(F.sum("count").alias("estimated_orders"))
        .withColumn("total_orders", facts.agg(F.count("*")).scalar())
        .where(F.col("estimated_orders") >= DOMINANT_SHARE * F.col("total_orders"))
    )
