"""Trial runs of the jobs that build and refresh the reports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs.audit import audit_mart
from stallbook.jobs.craftsmen import CRAFTSMAN_MART, rebuild_craftsman_mart
from stallbook.jobs.figures import backfill_figures, store_figures
from stallbook.jobs.load import WarehouseLoad
from stallbook.jobs.mart import (
    MartRefresh,
    RefreshRules,
    advance_watermark,
    rebuild_mart,
    refresh_mart,
    take_over_log,
    read_report_with_rejects,
)
from stallbook.jobs.naming import name_tables
from stallbook.jobs.nightly import load_and_refresh
from stallbook.plans.changes import read_watermark
from stallbook.plans.export import SourceExport
from stallbook.plans.report import ReportShape
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    ACTION,
    MONTHLY_METRICS,
    KEPT,
    LOAD_LOG,
    MART,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WAREHOUSE_TABLES,
)
from stallbook.trials.sandbox import TRIAL_TIME, Sandbox

# Log the trial's run date when there are no changes.
_RULES = RefreshRules(idle_date=TRIAL_TIME.date())

# A typical user query against the catalog tables.
MART_TOTALS_SQL = """
    SELECT report_period, customers, count_order, customer_money, facts,
           (SELECT count(*) FROM {database}.load_dates) AS log_rows
    FROM (
        SELECT report_period, count(*) AS customers, sum(count_order) AS count_order,
               sum(customer_money) AS customer_money
        FROM {database}.customer_report_datamart
        GROUP BY report_period
    )
    JOIN (
        SELECT date_format(order_created_date, 'yyyy-MM') AS report_period, sum(facts) AS facts
        FROM (SELECT order_created_date, count(*) AS facts FROM {database}.f_order GROUP BY order_created_date)
        GROUP BY 1
    ) USING (report_period)
"""


def mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer mart from the whole warehouse and return it, with a row for each tied top-ranked value."""
    sandbox = Sandbox(spark)
    rebuild_mart(spark, data_dir, sandbox.location, ReportShape(keep_ties=True), _RULES)
    return sandbox.read(MART)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart once from the given load log's watermark and return each row with its merge action."""
    sandbox = _build_mart_at_watermark(spark, data_dir)
    refresh_mart(spark, data_dir, sandbox.location, _RULES)
    return sandbox.current().read_with_actions(MART).drop(MART.id)


def mart_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status row of an incremental refresh: change counts, rows written and the logged date."""
    return refresh_mart(
        spark, data_dir, _build_mart_at_watermark(spark, data_dir).location, _RULES
    ).summary(spark)


def mart_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh that stops before updating the load log, rerun it and return the stored report.

    Rejected months are included so the metrics can be compared with a report over all orders.
    `log_rows` shows that only the second run was logged.
    """
    sandbox = _build_mart_at_watermark(spark, data_dir)
    MartRefresh(
        sandbox, Warehouse.at(spark, data_dir), _RULES, run_id="drill"
    ).write_changes()
    if read_watermark(spark, sandbox.location) != read_watermark(spark, data_dir):
        raise RuntimeError("The stopped refresh has moved the high-water mark.")
    refresh_mart(spark, data_dir, sandbox.location, _RULES, run_id="drill")
    log_rows = sandbox.read(LOAD_LOG).agg(F.count("*")).scalar().alias("log_rows")
    return _dated_report(sandbox).select(
        *MART.key, "count_order", "customer_money", log_rows
    )


def check_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit findings for a mart last refreshed at the given load log's watermark."""
    return audit_mart(
        spark, data_dir, _build_mart_at_watermark(spark, data_dir).location
    )


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load and mart refresh, then return the report, including rejected months."""
    warehouse = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    mart = Sandbox(spark)
    rebuild_mart(spark, warehouse.location, mart.location)
    load_and_refresh(spark, data_dir, warehouse.location, mart.location, TRIAL_TIME)
    return _dated_report(mart).select(
        "customer_name",
        "customer_email",
        "customer_address",
        "report_period",
        "customer_money",
        "platform_money",
        "count_order",
        "count_order_done",
    )


def mart_refresh_two_nights(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Return the report, including rejected months, after the initial build (night 0) and each of two nightly runs.

    The first run loads orders created before `cutoff` and the second loads the rest. Each row shows whether
    that run `recomputed` it and the resulting watermark (`mark`). IDs are stable across runs.
    """
    warehouse = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    mart = Sandbox(spark)
    orders, customers = (
        open_tables(spark, data_dir)
        .read_all([SOURCE_ORDERS, SOURCE_CUSTOMERS])
        .values()
    )
    is_before_cutoff = F.coalesce(
        F.col("order_created_date") < F.lit(cutoff), F.lit(False)
    )

    def snapshot_report(night: int) -> DataFrame:
        return _dated_report(mart).select(
            F.lit(night).alias("night"),
            MART.id,
            "customer_id",
            "customer_name",
            "customer_email",
            "report_period",
            "count_order",
            "customer_money",
            (F.col(ACTION) != KEPT).alias("recomputed"),
            F.lit(read_watermark(spark, mart.location)).alias("mark"),
        )

    take_over_log(spark, warehouse.location, data_dir, mart.location, all_facts=True)
    reports = [snapshot_report(0)]
    for night, batch_filter in enumerate((is_before_cutoff, ~is_before_cutoff), 1):
        batch_time = TRIAL_TIME + timedelta(days=night - 1)
        WarehouseLoad(
            warehouse, SourceExport(orders.where(batch_filter), customers), batch_time
        ).run()
        refresh_mart(
            spark,
            warehouse.location,
            mart.location,
            RefreshRules(idle_date=batch_time.date()),
        )
        reports.append(snapshot_report(night))
    return reduce(DataFrame.union, reports)


def published_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mart's monthly totals through the SQL catalog, `before` and `after` a refresh."""
    warehouse = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    mart = _build_mart_at_watermark(spark, data_dir)
    database = f"stallbook_trial_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=f"{mart.location}/_catalog",
    )
    name_tables(spark, warehouse.location, mart.location, database)

    def query_totals(phase: str) -> DataFrame:
        return stash(
            spark.sql(MART_TOTALS_SQL.format(database=database)).select(
                F.lit(phase).alias("phase"), "*"
            )
        )

    try:
        totals_before = query_totals("before")
        refresh_mart(spark, warehouse.location, mart.location, _RULES)
        return totals_before.union(query_totals("after"))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def mart_backfill_months(
    spark: SparkSession,
    data_dir: str,
    start_month: str = "2024-09",
    end_month: str = "2024-11",
) -> DataFrame:
    """Return the monthly metrics as of the watermark, after backfilling `start_month` through `end_month`."""
    sandbox = Sandbox(spark, data_dir, LOAD_LOG)
    store_figures(
        spark, data_dir, sandbox.location, loaded_by=read_watermark(spark, data_dir)
    )
    metrics = backfill_figures(
        spark, data_dir, sandbox.location, start_month, end_month
    ).read(MONTHLY_METRICS)
    is_rebuilt = F.col("report_period").between(start_month, end_month).alias("rebuilt")
    return metrics.select(
        *MART.key, "count_order", "customer_money", "count_order_done", is_rebuilt
    )


def load_log_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log with the next watermark appended."""
    load_log = advance_watermark(
        spark, data_dir, Sandbox(spark, data_dir, LOAD_LOG).location, _RULES
    ).read(LOAD_LOG)
    return load_log.withColumn(
        "is_new", F.col("id") == load_log.agg(F.max("id")).scalar()
    )


def craftsman_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the craftsman mart: monthly revenue net of fees, customers, completion time and top category."""
    return rebuild_craftsman_mart(spark, data_dir, Sandbox(spark).location).read(
        CRAFTSMAN_MART
    )


def _build_mart_at_watermark(spark: SparkSession, data_dir: str) -> Sandbox:
    sandbox = Sandbox(spark)
    take_over_log(spark, data_dir, data_dir, sandbox.location)
    return sandbox


def _dated_report(mart: Sandbox) -> DataFrame:
    return read_report_with_rejects(mart.current()).where("report_period IS NOT NULL")
