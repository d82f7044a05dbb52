"""Helpers that several test modules share."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import skew


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Some or all columns as tuples, sorted with nulls first. Stamps come back in UTC."""
    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    found = zip(*(column.to_pylist() for column in table.columns))
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(table: pa.Table) -> Counter:
    """The rows without their order, and floating-point numbers without their last digits."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with every table of a folder as a view."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            database.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
        return pa.table(database.sql(statement))


def assert_matches_sql(
    rows: DataFrame | pa.Table, data_dir: str, statement: str
) -> pa.Table:
    """Compare the columns that the statement gives, and return its result."""
    expected = run_sql(data_dir, statement)
    found = rows.toArrow() if isinstance(rows, DataFrame) else rows
    assert to_multiset(found.select(expected.column_names)) == to_multiset(expected)
    return expected


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def broadcast_threshold(spark: SparkSession, size: int) -> AbstractContextManager:
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": size})


@contextmanager
def as_if_large(spark: SparkSession, threshold: int = -1) -> Iterator[None]:
    """Make small tables take the paths of huge ones: every hot key is found and work stays spread over tasks.

    Nothing is broadcast, or with a `threshold` of 0 only what the library has measured.
    """
    spread = settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False})
    with broadcast_threshold(spark, threshold), spread, patch.multiple(
        skew, SAMPLE=1.0, LEAST_SIGHTINGS=2
    ):
        yield
