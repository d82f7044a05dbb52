"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.sizing import (
    is_aggregated,
    is_auto_broadcastable,
    num_shuffle_partitions,
)
from stallbook.operators.skew import SALT, HotKeys, SkewProfile, row_position


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on equal, non-null keys. Rows that cannot match are dropped before the shuffle.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed partitions.
    Use `salted_lookup_join` when a hot key is expected.

    `how` is inner, left, left_semi or left_anti. The column order of `df` is preserved.
    """
    if is_aggregated(lookup_df):
        # Spark splits a skewed join only if both sides come directly from a shuffle, so it must not reuse an
        # aggregation's shuffle. Coalescing to the maximum partition count discards the partitioning without moving data.
        lookup_df = lookup_df.coalesce(num_shuffle_partitions(lookup_df))
    return _join(df, lookup_df, on, how)


def _join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join on keys known not to be skewed. Upstream and downstream operations may share the join's shuffle."""
    join_keys = _normalize_join_keys(on)
    key_aliases = {name: f"_side_{name}" for name in join_keys}
    if how in ("inner", "left_semi"):
        df = df.where(is_complete_key(join_keys))
    lookup_df = lookup_df.where(is_complete_key(join_keys)).withColumnsRenamed(
        key_aliases
    )
    join_condition = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    return df.join(lookup_df, F.expr(join_condition), how).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    skew: SkewProfile,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join` for very large tables, salting hot keys before the shuffle instead of splitting them after it.

    `skew` profiles the source table of `df`, and `spread_by` is a column that varies
    within a key. Hot key detection is skipped if Spark will broadcast `lookup_df`.
    """
    if skew.harmless or is_auto_broadcastable(lookup_df):
        return _join(df, lookup_df, on, how)
    return _salted_join(
        df, lookup_df, skew.hot(_normalize_join_keys(on)), spread_by, how
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    return _join(
        hot_keys.salt(df, spread_by),
        hot_keys.replicate(lookup_df),
        hot_keys.salted_key,
        how,
    ).drop(SALT)


def repartitioned_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    skew: SkewProfile,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a `salted_lookup_join` with partitions whose size stays bounded as the table grows.

    Only `lookup_df` is repartitioned, and Spark shuffles `df` to match. If `df` were repartitioned instead,
    Spark would push a semi-join or anti-join below that shuffle.
    """
    if skew.harmless or is_auto_broadcastable(lookup_df):
        return _join(df, lookup_df, on, how)
    hot_keys = skew.hot(_normalize_join_keys(on))
    lookup_df = skew.deal(hot_keys.replicate(lookup_df), *hot_keys.salted_key)
    return _join(
        hot_keys.salt(df, spread_by), lookup_df, hot_keys.salted_key, how
    ).drop(SALT)


def fanout_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    fanout_keys: HotKeys,
    skew: SkewProfile,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `salted_lookup_join` where `lookup_df` has heavily repeated keys and is already salted on them.

    Splitting these `fanout_keys` into salt buckets on the lookup side too spreads their matches across many tasks.
    """
    if not fanout_keys:
        return salted_lookup_join(df, lookup_df, fanout_keys.key, skew, spread_by, how)
    df = fanout_keys.replicate(df).withColumnRenamed(SALT, "_piece")
    lookup_df = lookup_df.withColumnRenamed(SALT, "_piece").withColumn(
        "_found", F.lit(True)
    )
    hot_keys = skew.hot(fanout_keys.key)
    joined = _join(
        hot_keys.salt(df, spread_by),
        hot_keys.replicate(lookup_df),
        [*hot_keys.salted_key, "_piece"],
        how,
    )
    # Drop the unmatched rows caused by empty salt buckets, since a fan-out key has matches in its other buckets.
    return joined.where(F.col("_found") | ~fanout_keys.is_hot()).drop(
        SALT, "_piece", "_found"
    )


def auto_salted_lookup_join(
    stored_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `salted_lookup_join` on data read directly from files, which is cheap to profile for hot keys."""
    return salted_lookup_join(
        stored_df, lookup_df, on, SkewProfile(stored_df), row_position(), how
    )


def shuffle_lookup_join(
    stored_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an `auto_salted_lookup_join` that never broadcasts `lookup_df`.

    Spark estimates exploded data at its size before the explode, so it could broadcast an arbitrarily large result.
    """
    return _salted_join(
        stored_df,
        lookup_df.hint("merge"),
        SkewProfile(stored_df).hot(_normalize_join_keys(on)),
        row_position(),
        how,
    )


def null_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    """Run a salted lookup join on `hot_keys.key` with null-safe equality.

    The join key is wrapped in a struct, which is never null, so no null filter is pushed down into `lookup_df`.
    If `lookup_df` is an aggregate of `df`, Spark can then compute their shared subplan once.
    """
    key_struct = F.struct(*hot_keys.salted_key).alias("_key")
    lookup_df = (
        hot_keys.replicate(lookup_df).select("*", key_struct).drop(*hot_keys.salted_key)
    )
    return _join(
        hot_keys.salt(df, spread_by).select("*", key_struct), lookup_df, "_key", how
    ).drop("_key", SALT)


def find_unmatched_rows(
    df: DataFrame, stored_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is missing from `stored_df` or contains a null. Non-null keys must be unique in `df`.

    A plain anti-join cannot broadcast its left side. Here, if `df` is small, Spark pushes the semi-join
    below the `distinct` and streams `stored_df` against the broadcast keys without shuffling it.
    """
    join_keys = _normalize_join_keys(on)
    matched_keys = _join(
        stored_df.select(join_keys).distinct(),
        df.select(join_keys),
        join_keys,
        "left_semi",
    )
    return _join(df, matched_keys, join_keys, "left_anti")
