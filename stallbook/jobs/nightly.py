"""Nightly pipeline: load a source export into the warehouse, then refresh the mart."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stallbook.jobs.load import LoadResult, load_warehouse, resolve_batch_time
from stallbook.jobs.mart import RefreshRules, RefreshStatus, rebuild_mart, refresh_mart
from stallbook.plans.load import LoadRules
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import MART


def load_and_refresh(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    mart_dir: str,
    batch_time: datetime | None = None,
    load_rules: LoadRules = LoadRules(),
    refresh_rules: RefreshRules = RefreshRules(),
    run_id: str | None = None,
) -> tuple[LoadResult, RefreshStatus]:
    """Load the export, then refresh the mart, or build it if it does not exist.

    The refresh reads the warehouse published by the load and does not run if the load fails.
    A retry with the same `run_id` skips the steps that have already been published.
    """
    resolved_batch_time = resolve_batch_time(
        open_tables(spark, warehouse_dir), batch_time or datetime.now(UTC)
    )
    load_result = load_warehouse(
        spark, export_dir, warehouse_dir, resolved_batch_time, load_rules, run_id
    )
    mart_job = refresh_mart if open_tables(spark, mart_dir).has(MART) else rebuild_mart
    return load_result, mart_job(
        spark, warehouse_dir, mart_dir, rules=refresh_rules, run_id=run_id
    )
