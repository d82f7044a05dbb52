"""Top-N and mode per group. Lower-ranked rows are pruned before the shuffle, so large groups add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1. Each task keeps only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn(position_col, row_number).where(F.col(position_col) <= limit)


def top_by_count(
    counts: DataFrame,
    group: Sequence[str],
    value_col: str,
    count_col: str,
    keep_ties: bool,
) -> DataFrame:
    """Return the rows with the highest `count_col` in each group.

    Unless `keep_ties` is set, ties are broken by the smallest `value_col` (strings in byte order, nulls last).
    """
    if not keep_ties:
        return top_n_per_group(
            counts, group, [F.desc(count_col), F.asc_nulls_last(value_col)], 1, "_rank"
        ).drop("_rank")
    rank = F.rank().over(Window.partitionBy(*group).orderBy(F.desc(count_col)))
    return counts.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def most_frequent(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    count_col: str,
    keep_ties: bool,
) -> DataFrame:
    """Return each group's most frequent `value_col`, with its frequency as `count_col`. Null counts as a value."""
    counts = rows.groupBy(*group, value_col).agg(F.count("*").alias(count_col))
    return top_by_count(counts, group, value_col, count_col, keep_ties)


def most_frequent_per_column(
    rows: DataFrame, group: Sequence[str], **count_cols: str
) -> DataFrame:
    """Return one row per group with the most frequent value of each given column, computed in a single pass.

    `count_cols` maps each value column to the output column for its frequency. Null counts as a
    value, and ties are broken by the smallest value (strings in byte order, nulls last).
    """
    grouped = rows.groupingSets(
        [[*group, value_col] for value_col in count_cols], *group, *count_cols
    )
    counts = grouped.agg(
        F.count("*").alias("_count"),
        *(F.grouping(value_col).alias(f"_no_{value_col}") for value_col in count_cols),
    )

    def build_mode_expr(value_col: str) -> Column:
        sort_key = F.struct(
            -F.col("_count"),
            F.isnull(value_col),
            value_col,
            F.col("_count").alias(count_cols[value_col]),
        )
        return F.min(F.when(F.col(f"_no_{value_col}") == 0, sort_key)).alias(
            f"_best_{value_col}"
        )

    modes = counts.groupBy(*group).agg(*map(build_mode_expr, count_cols))
    return modes.select(
        *group,
        *(
            f"_best_{value_col}.{name}"
            for value_col in count_cols
            for name in (value_col, count_cols[value_col])
        ),
    )


def weighted_most_frequent_per_column(
    rows: DataFrame, group: Sequence[str], **weight_cols: str
) -> DataFrame:
    """Compute a weighted `most_frequent_per_column`, where `weight_cols` maps each value column to its weight column.

    This sorts instead of building a hash map, and needs no shuffle if the data is already partitioned by group.
    Each group is processed by one task, so large groups must be pre-aggregated.
    """
    totals = {
        weight_col: F.sum(weight_col).over(Window.partitionBy(*group, value_col))
        for value_col, weight_col in weight_cols.items()
    }

    def build_mode_expr(value_col: str) -> Column:
        return F.min(
            F.struct(
                -F.col(weight_cols[value_col]),
                F.isnull(value_col),
                value_col,
                weight_cols[value_col],
            )
        ).alias(f"_best_{value_col}")

    modes = (
        rows.withColumns(totals).groupBy(*group).agg(*map(build_mode_expr, weight_cols))
    )
    return modes.select(
        *group,
        *(
            f"_best_{value_col}.{name}"
            for value_col in weight_cols
            for name in (value_col, weight_cols[value_col])
        ),
    )


def count_most_frequent(
    rows: DataFrame, group: Sequence[str], value_col: str, tie_count_col: str
) -> DataFrame:
    """Count the values tied for most frequent in each group, without collecting them in a single task."""
    histogram = (
        rows.groupBy(*group, value_col)
        .count()
        .groupBy(*group, "count")
        .agg(F.count("*").alias(tie_count_col))
    )
    return histogram.groupBy(*group).agg(
        F.max_by(tie_count_col, "count").alias(tie_count_col)
    )


def deduplicate_by_rank(
    rows: DataFrame, key: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, comparing `rank_cols` in order and treating null as the smallest value.

    Only the columns in `key` and `rank_cols` are returned.
    """
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*rank_cols)).alias("_best"))
        .select(*key, "_best.*")
    )
