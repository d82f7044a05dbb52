"""Dry run of a warehouse load: count the changes without writing anything."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.execution import cached
from stallbook.operators.joins import find_unmatched_rows
from stallbook.plans.export import SourceExport
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import DIMENSIONS, FACTS, WAREHOUSE_TABLES, Table


def warehouse_load_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows that a load would insert, update, match unchanged or leave untouched in each table.

    `conflict_keys` counts the keys it would quarantine. The export is read from `data_dir`, which
    is also the default warehouse location.
    """
    export = SourceExport.at(spark, data_dir)
    stored = open_tables(spark, warehouse_dir or data_dir).read_all(WAREHOUSE_TABLES)
    with ExitStack() as stack:
        incoming = {
            table: stack.enter_context(cached(export.versions(table)))
            for table in DIMENSIONS
        }
        dimension_ids = {
            table: _preview_dimension_ids(stored[table], incoming[table], table)
            for table in DIMENSIONS
        }
        incoming[FACTS] = export.resolve(dimension_ids)
        table_counts = (
            _outcome(stored[table], incoming[table], table)
            for table in WAREHOUSE_TABLES
        )
        # Collect the four summary rows while the dimension versions are still cached.
        return spark.createDataFrame(reduce(DataFrame.union, table_counts).toArrow())


def _preview_dimension_ids(
    stored: DataFrame, versions: DataFrame, table: Table
) -> DataFrame:
    """Return the natural keys and ids a dimension would have. New keys use their hash as a placeholder id."""
    non_conflicting_keys = versions.groupBy(*table.key).count().where("count = 1")
    new_keys = find_unmatched_rows(non_conflicting_keys, stored, table.key)
    return stored.select(*table.key, table.id).union(
        new_keys.select(*table.key, F.xxhash64(*table.key))
    )


def _outcome(stored: DataFrame, offered: DataFrame, table: Table) -> DataFrame:
    """Return one row of change counts, aggregating by version and then by key to avoid a join."""
    tagged_dfs = (
        df.select(*table.version_columns, F.lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored, True), (offered, False))
    )
    return (
        DataFrame.union(*tagged_dfs)
        .groupBy(*table.version_columns)
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.expr("bool_or(NOT is_stored) AS offered"),
        )
        .groupBy(*table.key)
        .agg(
            F.count_if("offered").alias("versions"),
            F.sum("stored").alias("stored"),
            F.expr("sum(if(offered, stored, 0)) AS confirmed"),
        )
        .withColumn("complete", is_complete_key(table.key))
        .withColumn("merged", F.expr("complete AND versions = 1"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "sum(if(complete, int(merged AND stored = 0), versions)) AS inserted",
            "sum(if(merged, stored - confirmed, 0)) AS changed",
            "sum(if(merged, confirmed, 0)) AS unchanged",
            "sum(if(merged, 0, stored)) AS kept",
            "count_if(complete AND versions > 1) AS conflict_keys",
        )
        .fillna(0)
    )
