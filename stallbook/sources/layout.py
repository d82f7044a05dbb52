"""Partitioning and file layout for Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stallbook.functions.dates import report_period, utc_date
from stallbook.sources.tables import ACTION, ACTIONS, TEXT, TIMESTAMP, Table

# Partition value for rows with a null date.
UNDATED_PARTITION = "undated"


def month_partition(table: Table) -> Column:
    """Return the partition value expression for a table partitioned by month."""
    column = F.col(table.monthly_by)
    dtype = table.types[table.monthly_by]
    if dtype != TEXT:
        column = report_period(utc_date(column) if dtype == TIMESTAMP else column)
    return F.coalesce(column, F.lit(UNDATED_PARTITION))


def rebalance_by_month(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance a month-partitioned table to avoid writing one small file per task and month.

    Rebalancing coalesces small months into one task and splits large ones across several.
    """
    if not table.monthly_by:
        return df
    return (
        df.withColumn("_month", month_partition(table))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def exclude_files_predicate(urls: Iterable[str]) -> str:
    """Build a SQL predicate that prunes the given files from a scan without opening them."""
    literals = ("'" + url.replace("'", "\\'") + "'" for url in urls)
    return f"_metadata.file_path NOT IN ({', '.join(literals)})"


def staging_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the _SUCCESS marker, for folders that are only read once complete."""
    # Ids rarely repeat within a file, so Parquet would build a dictionary only to discard it.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name in df.columns
        if name.rpartition("_")[2] == "id"
    }
    return df.write.options(**encoding_options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )


def write_files(
    df: DataFrame,
    types: dict[str, DataType],
    path: str,
    partition_cols: dict[str, Column],
    metrics: dict[str, Column],
) -> dict:
    """Write the declared columns, plus `action` if present, as Parquet partitioned by `partition_cols`.

    Returns the `metrics`, the row count (`rows`) and a count per action. All are observed during
    the write, so `df` is evaluated only once.
    """
    columns = [
        f"CAST({name} AS {dtype.simpleString()}) AS {name}"
        for name, dtype in types.items()
    ]
    metrics = {"rows": F.count("*"), **metrics}
    if ACTION in df.columns:
        columns.append(ACTION)
        metrics |= {
            action: F.expr(f"count_if({ACTION} = '{action}')") for action in ACTIONS
        }

    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    writer = staging_writer(
        observed_df.withColumns(partition_cols).selectExpr(*columns, *partition_cols)
    )
    # Files are retained for every release, which justifies stronger compression than Spark's default.
    writer.partitionBy(*partition_cols).parquet(path, compression="zstd")
    return observation.get
