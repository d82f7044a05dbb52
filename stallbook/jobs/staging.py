"""Jobs that write the export to staging tables for inspection or downstream consumers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallbook.plans.export import SourceExport
from stallbook.sources.releases import Release, open_tables, publish_table
from stallbook.sources.tables import (
    DIMENSIONS,
    LOST_ORDERS,
    RESOLVED_ORDERS,
    STAGED_ORDERS,
)


def stage_export(spark: SparkSession, export_dir: str, staging_dir: str) -> Release:
    """Overwrite `staged_orders` with the export's orders, enriched with customer attributes."""
    return publish_table(
        spark, staging_dir, STAGED_ORDERS, SourceExport.at(spark, export_dir).staged()
    )


def stage_facts(
    spark: SparkSession, export_dir: str, warehouse_dir: str, staging_dir: str
) -> Release:
    """Overwrite `resolved_orders` with the staged orders that match the dimensions, adding their surrogate keys."""
    dimensions = open_tables(spark, warehouse_dir).read_all(DIMENSIONS)
    resolved = SourceExport.at(spark, export_dir).resolve(dimensions, repeats=True)
    return publish_table(spark, staging_dir, RESOLVED_ORDERS, resolved)


def stage_lost_orders(
    spark: SparkSession, export_dir: str, staging_dir: str
) -> Release:
    """Overwrite `lost_orders` with the order rows that have a missing customer or an incomplete natural key."""
    return publish_table(
        spark,
        staging_dir,
        LOST_ORDERS,
        SourceExport.at(spark, export_dir).lost_orders(),
    )
