"""Register published tables as views in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallbook.sources.releases import Store
from stallbook.sources.tables import LOAD_LOG, MART, WAREHOUSE_TABLES


def name_tables(
    spark: SparkSession, warehouse_dir: str, mart_dir: str, database: str
) -> None:
    """Register the four warehouse tables, the mart and its load log as `<database>.<table>` views.

    The views read the published files, so no data is copied. Every later job that publishes to these
    locations repoints the views to its release, and they never expose uncommitted data.
    They are visible to other sessions that share the catalog.
    """
    for location, tables in (
        (warehouse_dir, WAREHOUSE_TABLES),
        (mart_dir, (MART, LOAD_LOG)),
    ):
        draft = Store(spark, location).draft()
        draft.notes.setdefault("views", {}).update(
            {table.name: database for table in tables}
        )
        draft.publish()
