"""Forecast monthly order volume per category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import month_index, shift_month
from stallbook.operators.joins import lookup_join
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import FACTS, PRODUCTS

# Number of trailing months that set the forecast level. Seasonality comes from all prior years.
BASE_MONTHS = 3


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual orders per category for `months` months starting at `first_month`.

    Each category's recent volume is scaled by the marketplace-wide change over the same period in prior
    years, which captures both trend and seasonality. Small categories are too noisy to estimate their
    own seasonality. The forecast uses only data from before `first_month`.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"A forecast covers 1 to 12 months, not {months}.")
    tables = open_tables(spark, data_dir)
    month_offset = (
        month_index("order_created_date") - month_index(F.lit(first_month))
    ).alias("ahead")
    product_counts = (
        tables.read(FACTS)
        .groupBy("product_id", month_offset)
        .count()
        .where(F.col("ahead") < months)
    )
    categories = (
        tables.read(PRODUCTS)
        .select("product_id", F.lower(F.trim("product_type")).alias("category"))
        .dropna()
    )
    demand = stash(
        lookup_join(product_counts, categories, "product_id")
        .groupBy("category", "ahead")
        .agg(F.sum("count").alias("orders"))
    )

    monthly_totals = dict(
        demand.where("ahead < 0").groupBy("ahead").agg(F.sum("orders")).collect()
    )
    base_orders = F.sum(
        F.when(F.col("ahead").between(-BASE_MONTHS, -1), F.col("orders")).otherwise(0)
    )
    forecasts = [
        F.struct(
            F.lit(f"{shift_month(first_month, step):%Y-%m}").alias("report_period"),
            (base_orders * seasonal_factor(monthly_totals, step)).alias(
                "forecast_orders"
            ),
            F.sum(F.when(F.col("ahead") == step, F.col("orders")).otherwise(0)).alias(
                "actual_orders"
            ),
        )
        for step in range(months)
    ]
    return (
        demand.groupBy("category")
        .agg(F.min("ahead").alias("first_seen"), F.array(*forecasts).alias("forecasts"))
        .where("first_seen < 0")
        .select("category", F.inline("forecasts"))
    )


def seasonal_factor(monthly_totals: Mapping[int, int], step: int) -> float:
    """Return the ratio of orders at month offset `step` to orders in the base months, pooled over prior years.

    `monthly_totals` maps (negative) offsets from the first forecast month to order counts.
    With no prior year, the forecast falls back to the mean of the base months that have orders.
    """
    base_offsets = range(-BASE_MONTHS, 0)
    lags = [
        lag
        for lag in range(12, -min(monthly_totals, default=0), 12)
        if all(month - lag in monthly_totals for month in base_offsets)
    ]
    if not lags:
        return 1 / max(1, sum(month in monthly_totals for month in base_offsets))
    return sum(monthly_totals.get(step - lag, 0) for lag in lags) / sum(
        monthly_totals[month - lag] for lag in lags for month in base_offsets
    )
