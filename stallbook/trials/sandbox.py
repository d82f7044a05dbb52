"""A sandbox for running jobs against real tables without modifying them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.releases import Store
from stallbook.sources.scratch import new_scratch_path
from stallbook.sources.tables import Table

# Dry runs use a fixed timestamp so that their results can be compared row by row.
TRIAL_TIME = datetime(2025, 3, 1, 3, tzinfo=UTC)


class Sandbox(Store):
    """A scratch release store in the shared directory, seeded with selected tables from `data_dir`.

    Seed tables are referenced rather than copied, and all writes go to the sandbox.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, *tables: Table
    ):
        super().__init__(spark, new_scratch_path(spark, "trial"))
        self.before = self.seed(data_dir, tables) if data_dir else self.current()

    def read(self, table: Table) -> DataFrame:
        """Read a table from the current release, or return an empty DataFrame if it has not been written yet."""
        release = self.current()
        return (
            release.read(table)
            if release.has(table)
            else create_small_dataframe(self.spark, [], table.schema)
        )

    def previous_id(self, table: Table) -> Column:
        """Return a column with the row's ID if it was assigned before the dry run, and null otherwise."""
        return F.when(F.col(table.id) <= self.before.highest_id, F.col(table.id)).alias(
            "previous_id"
        )
