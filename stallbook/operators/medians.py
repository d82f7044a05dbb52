"""Exact medians for high-cardinality groupings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_with_median(
    value_counts: DataFrame,
    group: Sequence[str],
    value_col: str,
    weight_col: str,
    median_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with the `aggregates` and the interpolated median of integer `value_col` as `median_col`.

    `weight_col` holds the frequency of each row's value; nulls are ignored. A single sort finds every group's
    median, which is much cheaper than the per-group hash map that `percentile` builds. Each group is
    processed by one task, so large groups must be pre-aggregated to one row per value.
    """
    window = Window.partitionBy(*group).orderBy(value_col)
    weight_sum = F.sum(F.when(F.isnotnull(value_col), F.col(weight_col)))
    cumulative_weight = weight_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = weight_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lower, upper = (
        f"min({value_col}) FILTER (WHERE _past_middle {op} 0)" for op in (">=", ">")
    )
    return (
        value_counts.withColumn("_past_middle", 2 * cumulative_weight - total_weight)
        .groupBy(*group)
        .agg(
            *aggregates,
            F.expr(f"CAST(({lower} + {upper}) * 0.5 AS decimal(10,1)) AS {median_col}"),
        )
    )
