"""Upserts by natural key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.joins import (
    lookup_join,
    find_unmatched_rows,
    salted_lookup_join,
)
from stallbook.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    try_broadcast,
    estimate_row_bytes,
    num_shuffle_partitions,
)
from stallbook.operators.skew import SkewProfile
from stallbook.sources.layout import rebalance_by_month, month_partition
from stallbook.sources.tables import (
    ACTION,
    INSERTED,
    KEPT,
    LOAD_TIMESTAMP,
    UNCHANGED,
    UPDATED,
    Table,
)

# Broadcasting a batch scans the table twice, so it pays off only if it avoids shuffling this many times the batch size.
BROADCAST_RATIO = 4


def _struct_from_alias(alias: str, columns: Sequence[str]) -> Column:
    return F.struct(*(f"{alias}.{column}" for column in columns))


def any_column_changed(columns: Sequence[str]) -> Column:
    """Build a `merge` condition that is true if the incoming row differs in any of `columns`, using null-safe equality."""
    return _struct_from_alias("incoming", columns) != _struct_from_alias(
        "stored", columns
    )


def incoming_is_greater(columns: Sequence[str]) -> Column:
    """Build a `merge` condition that is true if the incoming row is greater, comparing `columns` in order with nulls first."""
    return _struct_from_alias("incoming", columns) > _struct_from_alias(
        "stored", columns
    )


def find_conflicting_keys(distinct_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys shared by multiple distinct rows, with their row count as `versions`."""
    return (
        distinct_df.groupBy(*key)
        .agg(F.count_if(is_complete_key(key)).alias("versions"))
        .where("versions > 1")
    )


def merge(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    table: Table,
    update_if: Column | None = None,
) -> DataFrame:
    """Upsert `incoming_df` into `stored_df` and return the rows of `table`, each with its `action`, ready to write.

    `incoming_df` has all the table's columns except the id, and at most one row per non-null key. It is
    read several times, so it should be a stored table or materialized with `stash`.

    * updated: a matched stored row takes the incoming attributes and load timestamp, including
      nulls, and keeps its id. If several stored rows share the key, this applies to each of them.
    * unchanged: the key matches, but `update_if` is false. The condition can reference both rows
      through the structs `stored` and `incoming`.
    * kept: the key is not in the incoming batch. Rows are never deleted.
    * inserted: the key is new, or contains a null and so cannot match. The row's id is null
      until it is written.
    """
    value_cols = [*table.attributes, LOAD_TIMESTAMP]
    action = F.when(F.isnull(table.id), INSERTED).when(F.isnull("incoming"), KEPT)
    action = (
        action.otherwise(UPDATED)
        if update_if is None
        else action.when(update_if, UPDATED).otherwise(UNCHANGED)
    )
    use_incoming = f"{ACTION} IN ('{INSERTED}', '{UPDATED}')"
    select_exprs = [
        (
            f"if({use_incoming}, incoming.{name}, {name}) AS {name}"
            if name in value_cols
            else name
        )
        for name in table.columns
    ]
    joined = _full_outer_join(stored_df, incoming_df, table, value_cols).withColumn(
        "stored", F.struct(*value_cols)
    )
    return joined.withColumn(ACTION, action).selectExpr(*select_exprs, ACTION)


def _full_outer_join(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    table: Table,
    value_cols: Sequence[str],
) -> DataFrame:
    """Full outer join the stored and incoming rows, choosing a strategy based on their sizes and keys."""
    key = list(table.key)
    skew = SkewProfile(stored_df)
    batch_cols = [*key, F.struct(*value_cols).alias("incoming")]
    if not skew.harmless and table.monthly_by:
        batch_df = incoming_df.select(batch_cols)
        has_date = F.isnotnull(table.monthly_by)
        joined = _outer_join_by_month(stored_df, batch_df.where(has_date), table, skew)
        return joined.unionByName(
            rebalance_by_month(batch_df.where(~has_date), table),
            allowMissingColumns=True,
        )
    prefer_broadcast = not skew.harmless and estimated_bytes(
        stored_df
    ) >= BROADCAST_RATIO * estimated_bytes(incoming_df)
    if prefer_broadcast and (broadcast_df := try_broadcast(incoming_df)) is not None:
        return _broadcast_outer_join(stored_df, broadcast_df.select(batch_cols), table)
    return _shuffled(stored_df, incoming_df.select(batch_cols), table, skew)


def _broadcast_outer_join(
    stored_df: DataFrame, batch_df: DataFrame, table: Table
) -> DataFrame:
    """Outer join against a broadcast batch. The stored rows are not shuffled, so they stay clustered by month."""
    inserts = rebalance_by_month(
        find_unmatched_rows(batch_df, stored_df, table.key), table
    )
    return lookup_join(stored_df, batch_df, table.key, "left").unionByName(
        inserts, allowMissingColumns=True
    )


def _shuffled(
    stored_df: DataFrame, batch_df: DataFrame, table: Table, skew: SkewProfile
) -> DataFrame:
    key = list(table.key)
    if skew.hot(key):
        # Spark cannot split a hot key in a full outer join, and salting that join would produce spurious unmatched rows.
        joined = salted_lookup_join(stored_df, batch_df, key, skew, table.id, "left")
        inserts = find_unmatched_rows(batch_df, stored_df, key)
    else:
        joined = stored_df.join(batch_df.where(is_complete_key(key)), key, "full")
        inserts = batch_df.where(~is_complete_key(key))
    return rebalance_by_month(
        joined.unionByName(inserts, allowMissingColumns=True), table
    )


def _outer_join_by_month(
    stored_df: DataFrame, batch_df: DataFrame, table: Table, skew: SkewProfile
) -> DataFrame:
    """Shuffle only the months with many incoming rows, and broadcast the few late-arriving rows for the other months."""
    dense_predicates = _dense_month_predicates(batch_df, table)
    if not dense_predicates:
        return _broadcast_outer_join(stored_df, F.broadcast(batch_df), table)
    is_dense = F.expr(" OR ".join(dense_predicates))
    is_sparse = ~is_dense | F.isnull(table.monthly_by)
    late_df = batch_df.where(is_sparse)
    sparse_joined = _broadcast_outer_join(
        stored_df.where(is_sparse),
        F.broadcast(late_df) if broadcast_limit(late_df) >= 0 else late_df,
        table,
    )
    stored_df = stored_df.where(is_dense)
    batch_df = batch_df.where(is_dense)
    if skew.hot(table.key):
        return sparse_joined.unionByName(_shuffled(stored_df, batch_df, table, skew))
    return sparse_joined.unionByName(
        _copartitioned_outer_join(stored_df, batch_df, table, dense_predicates)
    )


def _dense_month_predicates(batch_df: DataFrame, table: Table) -> list[str]:
    """Return an incoming date range predicate for each month that, with all smaller months, exceeds the broadcast limit."""
    epoch_day = F.unix_date(table.monthly_by)
    month_stats = (
        batch_df.groupBy(month_partition(table))
        .agg(F.sum(estimate_row_bytes(batch_df)), F.min(epoch_day), F.max(epoch_day))
        .collect()
    )
    months_by_size = sorted(month_stats, key=lambda month: (month[1], month[0]))
    limit = broadcast_limit(batch_df)
    return [
        f"{table.monthly_by} BETWEEN date_from_unix_date({first_day}) AND date_from_unix_date({last_day})"
        for (_, _, first_day, last_day), cumulative_bytes in zip(
            months_by_size, accumulate(size for _, size, _, _ in months_by_size)
        )
        if cumulative_bytes > limit
    ]


def _copartitioned_outer_join(
    stored_df: DataFrame,
    batch_df: DataFrame,
    table: Table,
    month_predicates: Sequence[str],
) -> DataFrame:
    """Outer join both sides with one shuffle into single-month buckets. The write reuses that partitioning."""
    combined = stored_df.unionByName(batch_df, allowMissingColumns=True)
    row_counts = combined.agg(
        *(F.expr(f"count_if({predicate})") for predicate in month_predicates)
    ).first()
    buckets_per_month = [
        math.ceil(num_shuffle_partitions(combined) * row_count / sum(row_counts))
        for row_count in row_counts
    ]
    cases = " ".join(
        f"WHEN {predicate} THEN {end - num_buckets} + pmod(xxhash64({', '.join(table.key)}), {num_buckets})"
        for predicate, num_buckets, end in zip(
            month_predicates, buckets_per_month, accumulate(buckets_per_month)
        )
    )
    key_window = Window.partitionBy("_piece", *table.key)
    can_match = is_complete_key(table.key)
    incoming_values = F.when(
        can_match, F.first("incoming", ignorenulls=True).over(key_window)
    ).otherwise(F.col("incoming"))
    return (
        combined.withColumn("_piece", F.expr(f"CASE {cases} END"))
        .repartition("_piece")
        .withColumns(
            {
                "incoming": incoming_values,
                "_is_stored": can_match & (F.count(table.id).over(key_window) > 0),
            }
        )
        .where(F.isnotnull(table.id) | ~F.col("_is_stored"))
        .drop("_piece", "_is_stored")
    )
