"""Deduplicate warehouse tables by natural key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.joins import auto_salted_lookup_join
from stallbook.plans.star import Warehouse
from stallbook.sources.scratch import stash
from stallbook.sources.tables import FACTS, LOAD_TIMESTAMP, Table


def find_duplicate_members(df: DataFrame, dimension: Table) -> DataFrame:
    """Map each duplicate dimension row (`removed_id`) to the smallest id with the same key (`surviving_id`)."""
    duplicate_keys = (
        df.where(is_complete_key(dimension.key))
        .groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias("surviving_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return _map_removed_to_surviving_ids(df, duplicate_keys, dimension)


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Map each duplicate fact (`removed_id`) to the latest fact with the same key (`surviving_id`).

    Ties on load timestamp go to the highest id. Undated facts have an incomplete key and are never deduplicated.
    """
    # Counting is much cheaper than ranking, so find the duplicate keys first and rank only their rows.
    duplicate_keys = stash(
        facts.where(is_complete_key(FACTS.key))
        .groupBy(*FACTS.key)
        .count()
        .where("count > 1")
    )
    duplicates = stash(
        auto_salted_lookup_join(
            facts.select(FACTS.id, *FACTS.key, LOAD_TIMESTAMP),
            duplicate_keys,
            FACTS.key,
            "left_semi",
        )
    )
    surviving_ids = duplicates.groupBy(*FACTS.key).agg(
        F.max(F.struct(LOAD_TIMESTAMP, FACTS.id))[FACTS.id].alias("surviving_id")
    )
    return _map_removed_to_surviving_ids(duplicates, surviving_ids, FACTS)


def remove_duplicates(df: DataFrame, table: Table, id_mapping: DataFrame) -> DataFrame:
    """Drop the rows whose id is a `removed_id` in `id_mapping`."""
    return df.join(
        id_mapping.select(F.col("removed_id").alias(table.id)), table.id, "left_anti"
    )


def remap_foreign_keys(
    facts: DataFrame, id_mappings: Mapping[Table, DataFrame]
) -> DataFrame:
    """Replace foreign keys to removed dimension rows with the surviving ids. The result is cheap to reread."""
    surviving_columns = {
        dimension.id: f"surviving_{dimension.id}" for dimension in id_mappings
    }
    lookups = {
        dimension: ids.toDF(dimension.id, surviving_columns[dimension.id])
        for dimension, ids in id_mappings.items()
    }
    joined_df = Warehouse(facts, lookups).all_facts(
        *FACTS.columns, *surviving_columns.values(), shared=True
    )
    return joined_df.withColumns(
        {old: F.coalesce(new, old) for old, new in surviving_columns.items()}
    ).select(*FACTS.columns)


def _map_removed_to_surviving_ids(
    df: DataFrame, surviving_ids: DataFrame, table: Table
) -> DataFrame:
    removed_df = auto_salted_lookup_join(df, surviving_ids, table.key).where(
        f"{table.id} <> surviving_id"
    )
    return removed_df.select(F.col(table.id).alias("removed_id"), "surviving_id")
