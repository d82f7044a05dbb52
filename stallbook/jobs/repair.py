"""Repair a warehouse that contains duplicate natural keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.execution import run_concurrently
from stallbook.plans.duplicates import (
    remap_foreign_keys,
    find_duplicate_facts,
    find_duplicate_members,
    remove_duplicates,
)
from stallbook.sources.layout import rebalance_by_month
from stallbook.sources.releases import Release, Store
from stallbook.sources.tables import BIGINT, DIMENSIONS, FACTS, WAREHOUSE_TABLES, Table

# For each warehouse table, the mapping from ids removed by the latest repair to their surviving ids.
ID_MAPS = {
    table: Table(f"{table.name}_id_map", {"removed_id": BIGINT, "surviving_id": BIGINT})
    for table in WAREHOUSE_TABLES
}


def repair_warehouse(spark: SparkSession, warehouse_dir: str) -> Release:
    """Deduplicate all four tables by natural key and publish them with their id maps.

    Duplicate dimension rows keep the smallest id, and fact foreign keys are remapped to it. Facts
    that then share a key are deduplicated to the latest row. Load timestamps are not updated, so
    rebuild the mart afterwards instead of refreshing it incrementally.
    """
    draft = Store(spark, warehouse_dir).draft()

    def deduplicate_table(table: Table, df: DataFrame, id_map: DataFrame) -> DataFrame:
        draft.replace(ID_MAPS[table], id_map)
        draft.replace(
            table,
            rebalance_by_month(
                remove_duplicates(df, table, draft.read(ID_MAPS[table])), table
            ),
        )
        return draft.read(ID_MAPS[table])

    dimensions = draft.read_all(DIMENSIONS)
    tasks = [
        partial(deduplicate_table, table, df, find_duplicate_members(df, table))
        for table, df in dimensions.items()
    ]
    facts = remap_foreign_keys(
        draft.read(FACTS), dict(zip(DIMENSIONS, run_concurrently(spark, *tasks)))
    )
    deduplicate_table(FACTS, facts, find_duplicate_facts(facts))
    return draft.publish()


def union_id_maps(release: Release) -> DataFrame:
    """Union the id maps of a repaired warehouse, tagging each row with its `table_name`."""
    id_maps = [
        release.read(map_table).select(F.lit(table.name).alias("table_name"), "*")
        for table, map_table in ID_MAPS.items()
    ]
    return reduce(DataFrame.union, id_maps)
