"""Dry runs of the streaming jobs: each processes its input files, stops and resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.plans.star import Warehouse
from stallbook.sources.tables import (
    CUSTOMERS,
    DIMENSION_KEYS,
    FACTS,
    SOURCE_ORDERS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    STAGED_ORDERS,
    LOAD_TIMESTAMP,
    WAREHOUSE_TABLES,
    Table,
)
from stallbook.streaming.figures import LIVE_METRICS, start_live_figures
from stallbook.streaming.loads import (
    STREAMED_ORDERS,
    start_order_staging,
    start_warehouse_load,
    get_first_stream_timestamp,
)
from stallbook.streaming.merges import (
    start_customer_merge,
    start_fact_merge,
    start_queues,
)
from stallbook.streaming.monitors import (
    DAILY_COUNTS,
    STALLED_ORDERS,
    start_stalled_orders,
    start_status_counts,
)
from stallbook.streaming.report import LIVE_REPORT
from stallbook.streaming.runner import await_streams
from stallbook.trials.sandbox import Sandbox


def _input_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def _run_and_resume(start_stream: Callable, spark: SparkSession, *paths: str) -> None:
    """Run a stream to completion, then restart it from its checkpoint to simulate the next scheduled run."""
    for _ in range(2):
        await_streams(start_stream(spark, *paths))


def stream_source_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source orders and return the deduplicated staging table."""
    sandbox = Sandbox(spark)
    _run_and_resume(
        start_order_staging,
        spark,
        _input_path(data_dir, SOURCE_ORDERS),
        data_dir,
        sandbox.location,
    )
    return sandbox.read(STREAMED_ORDERS).select(*STAGED_ORDERS.columns)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source orders into the warehouse and return the written facts with their natural keys."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    _run_and_resume(
        start_warehouse_load,
        spark,
        _input_path(data_dir, SOURCE_ORDERS),
        data_dir,
        sandbox.location,
    )
    return streamed_facts(sandbox)


def streamed_facts(sandbox: Sandbox) -> DataFrame:
    """Return the facts in the sandbox whose load timestamp was set by the streaming load."""
    start_time = get_first_stream_timestamp(sandbox.current())
    warehouse = Warehouse.of(sandbox.current()).where(
        F.col(LOAD_TIMESTAMP) >= timestamp_literal(start_time)
        if start_time
        else F.lit(False)
    )
    output_columns = [*DIMENSION_KEYS, "order_created_date", *FACTS.attributes]
    return warehouse.orders(FACTS.id, *output_columns).select(
        sandbox.previous_id(FACTS), *output_columns
    )


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged facts and return the merged order fact table."""
    sandbox = Sandbox(spark, data_dir, FACTS)
    _run_and_resume(
        start_fact_merge, spark, _input_path(data_dir, STAGED_FACTS), sandbox.location
    )
    return sandbox.read(FACTS).select(sandbox.previous_id(FACTS), *STAGED_FACTS.columns)


def stream_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged customers and return the merged customer dimension."""
    sandbox = Sandbox(spark, data_dir, CUSTOMERS)
    _run_and_resume(
        start_customer_merge,
        spark,
        _input_path(data_dir, STAGED_CUSTOMERS),
        sandbox.location,
    )
    return sandbox.read(CUSTOMERS).select(
        sandbox.previous_id(CUSTOMERS), *STAGED_CUSTOMERS.columns
    )


def stream_queues_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both queues into one warehouse concurrently and return the live monthly customer report."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    input_paths = _input_path(data_dir, STAGED_FACTS), _input_path(
        data_dir, STAGED_CUSTOMERS
    )
    _run_and_resume(start_queues, spark, *input_paths, sandbox.location)
    return sandbox.read(LIVE_REPORT)


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all facts and return the live monthly customer metrics."""
    sandbox = Sandbox(spark)
    _run_and_resume(
        start_live_figures,
        spark,
        _input_path(data_dir, FACTS),
        data_dir,
        sandbox.location,
    )
    return sandbox.read(LIVE_METRICS)


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged facts and return the count and value of distinct updates per day and status."""
    sandbox = Sandbox(spark)
    _run_and_resume(
        start_status_counts,
        spark,
        _input_path(data_dir, STAGED_FACTS),
        data_dir,
        sandbox.location,
    )
    return sandbox.read(DAILY_COUNTS)


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged facts and return the open orders with no updates for more than 14 days."""
    sandbox = Sandbox(spark)
    _run_and_resume(
        start_stalled_orders,
        spark,
        _input_path(data_dir, STAGED_FACTS),
        sandbox.location,
    )
    return sandbox.read(STALLED_ORDERS)
