"""Predict order completion time in days."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import completion_days
from stallbook.functions.text import normalize_category
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import auto_salted_lookup_join
from stallbook.plans.star import Warehouse
from stallbook.sources.scratch import stash
from stallbook.sources.tables import DONE, PRODUCTS

# Shrink each effect towards zero, as if its group had this many extra orders of the expected duration.
PRIOR_ORDERS = 1


def completion_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return predicted and, where known, actual days to completion for orders created on or after `cutoff`.

    The model trains only on orders completed before `cutoff`. Log duration is modeled as the global
    mean plus a category effect and a craftsman effect; unseen groups have an effect of zero.
    Training takes a single aggregation of the fact table.
    """
    warehouse = Warehouse.at(spark, data_dir, [PRODUCTS])
    actual = F.when(
        (F.col("order_status") == DONE) & (completion_days() >= 0), completion_days()
    )
    category = normalize_category("product_type").alias("category")
    training_stats = stash(
        warehouse.where(actual.isNotNull() & (F.col("order_completion_date") < cutoff))
        .all_facts("product_type", "craftsman_id", "days")
        .groupBy(category, "craftsman_id")
        .agg(F.count("*").alias("orders"), F.sum(F.log1p("days")).alias("log_days"))
    )

    global_mean = F.lit(
        training_stats.agg(F.sum("log_days") / F.sum("orders")).first()[0] or 0.0
    )
    category_baseline = global_mean + F.zeroifnull("category_effect")
    category_effects = _estimate_group_effects(training_stats, "category", global_mean)
    products = auto_salted_lookup_join(
        warehouse.dimensions[PRODUCTS].select("product_id", category),
        category_effects,
        "category",
    )
    craftsman_effects = _estimate_group_effects(
        auto_salted_lookup_join(training_stats, category_effects, "category", "left"),
        "craftsman_id",
        category_baseline,
    )
    products, craftsman_effects = run_concurrently(
        spark,
        partial(stash, products.drop("category")),
        partial(stash, craftsman_effects),
    )

    holdout = warehouse.where(F.col("order_created_date") >= cutoff)
    holdout = holdout.joined(products, "product_id", "left").joined(
        craftsman_effects, "craftsman_id", "left"
    )
    predicted = F.greatest(
        F.expm1(category_baseline + F.zeroifnull("craftsman_id_effect")), F.lit(0.0)
    )
    return holdout.facts.select(
        "order_id", predicted.alias("predicted_days"), actual.alias("actual_days")
    )


def _estimate_group_effects(
    training_stats: DataFrame, group_column: str, baseline: Column
) -> DataFrame:
    """Return each group's smoothed mean log-duration residual against `baseline`, as `<group_column>_effect`."""
    residual_sum = F.sum(F.col("log_days") - F.col("orders") * baseline)
    return training_stats.groupBy(group_column).agg(
        (residual_sum / (F.sum("orders") + PRIOR_ORDERS)).alias(
            f"{group_column}_effect"
        )
    )
