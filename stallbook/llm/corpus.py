"""Shared column expressions, join helpers and filters for document tables."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join, salted_lookup_join
from stallbook.operators.ranking import top_n_per_group
from stallbook.operators.sizing import try_broadcast
from stallbook.operators.skew import SkewProfile
from stallbook.sources.scratch import stash

# Word separators, formatted for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Broadcast size limit. Executors here share their memory with Python workers.
BROADCAST_BYTES = 32 << 20


def sanitized_text() -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitized_text().alias("text"))


def deterministic_uniform(seed: int, *columns: Column) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it is small enough; otherwise leave it for a shuffle join."""
    broadcast_df = try_broadcast(df, BROADCAST_BYTES)
    return df if broadcast_df is None else broadcast_df


def adaptive_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    skew: SkewProfile,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small enough and salting hot keys otherwise."""
    broadcast_df = try_broadcast(lookup_df, BROADCAST_BYTES)
    return (
        salted_lookup_join(df, lookup_df, on, skew, salt_by, how)
        if broadcast_df is None
        else lookup_join(df, broadcast_df, on, how)
    )


def filter_kept_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is marked `kept` in `keep_flags`, which has one row per input row.

    Rows are deduplicated on id and text. Rows with a null id are always kept. Only dropped and duplicate
    ids are joined to the documents, which avoids shuffling the texts when there are few such ids.
    """
    id_col = temp_column_name()
    rank_col = temp_column_name()
    by_id = keep_flags.where("doc_id IS NOT NULL").groupBy(
        F.col("doc_id").alias(id_col)
    )
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
    dropped_or_duplicate = stash(id_stats.where("NOT kept OR copies > 1"))

    join_condition = F.col("doc_id") == F.col(id_col)
    passthrough_docs = docs.join(
        broadcast_if_small(dropped_or_duplicate.select(id_col)),
        join_condition,
        "left_anti",
    )
    duplicate_ids = dropped_or_duplicate.where("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return passthrough_docs
    duplicate_docs = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "left_semi"
    )
    return passthrough_docs.union(
        top_n_per_group(
            duplicate_docs, ["doc_id", "text"], ["doc_id"], 1, rank_col
        ).drop(rank_col)
    )
