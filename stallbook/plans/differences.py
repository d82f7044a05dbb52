"""Diff two snapshots of a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import digest, is_complete_key
from stallbook.sources.tables import DIMENSIONS, LOAD_TIMESTAMP, Table


def count_table_changes(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return one row of change counts between two snapshots, matched by id and compared null-safely.

    `row_count` is the size of `after`. `inserted` counts new rows, and `null_key_inserted` those with a null in their
    key. `changed` rows differ in content, while `restamped` rows differ only in their load timestamp.
    """
    before_df = _project_for_diff(before, table)
    after_df = _project_for_diff(after, table)
    content_columns = [
        name for name in after_df.columns if name not in (table.id, LOAD_TIMESTAMP)
    ]
    is_unchanged = " AND ".join(
        f"later.{name} <=> earlier.{name}" for name in content_columns
    )
    # A full outer join is symmetric, so a snapshot that is compared with two others is shuffled only once.
    joined_df = after_df.alias("later").join(
        before_df.alias("earlier"), table.id, "full"
    )
    in_both = "earlier.has_key IS NOT NULL AND later.has_key IS NOT NULL"
    return joined_df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(later.has_key) AS row_count",
        "count_if(earlier.has_key IS NULL) AS inserted",
        "count_if(earlier.has_key IS NULL AND NOT later.has_key) AS null_key_inserted",
        f"count_if({in_both} AND NOT ({is_unchanged})) AS changed",
        f"count_if({is_unchanged} AND NOT later.{LOAD_TIMESTAMP} <=> earlier.{LOAD_TIMESTAMP}) AS restamped",
    )


def _project_for_diff(df: DataFrame, table: Table) -> DataFrame:
    """Select the id, load timestamp, content and a non-null `has_key` flag."""
    # Dimension rows are wide, so compare them by hash.
    content_columns = (
        [digest(table.version_columns).alias("content")]
        if table in DIMENSIONS
        else table.version_columns
    )
    return df.select(
        table.id,
        LOAD_TIMESTAMP,
        is_complete_key(table.key).alias("has_key"),
        *content_columns,
    )
