"""Dry runs of the jobs that write a single warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs.addresses import ADDRESS_HISTORY, rebuild_address_history
from stallbook.jobs.backlog import merge_fact_backlog
from stallbook.jobs.load import load_dimension
from stallbook.operators.joins import lookup_join
from stallbook.plans.load import LoadRules
from stallbook.sources.tables import (
    ACTION,
    CRAFTSMEN,
    CUSTOMERS,
    FACTS,
    INSERTED,
    KEPT,
    PRODUCTS,
    LOAD_TIMESTAMP,
    UNCHANGED,
    UPDATED,
    Table,
)
from stallbook.trials.sandbox import TRIAL_TIME, Sandbox


def merge_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert craftsmen from the export by name and email, and return the resulting dimension."""
    return _merged_dimension(spark, data_dir, CRAFTSMEN)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from the export by name, description and price, and return the resulting dimension."""
    return _merged_dimension(spark, data_dir, PRODUCTS)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers with orders in the export by name and email, and return the resulting dimension."""
    return _merged_dimension(spark, data_dir, CUSTOMERS)


def merge_craftsmen_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the craftsman dimension after a merge that resolves conflicts using the most recent order."""
    rules = LoadRules(on_conflict="latest", insert_null_keys=False)
    return _merged_dimension(spark, data_dir, CRAFTSMEN, rules).drop(CRAFTSMEN.id)


def merge_customers_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers, timestamping only new or changed rows, and return those with their old and new values."""
    sandbox = Sandbox(spark, data_dir, CUSTOMERS)
    rules = LoadRules(insert_null_keys=False, stamp_unchanged=False)
    release = load_dimension(
        spark, data_dir, sandbox.location, CUSTOMERS, TRIAL_TIME, rules
    ).release
    changed_df = release.read_with_actions(CUSTOMERS).where(
        F.col(ACTION).isin(INSERTED, UPDATED)
    )
    previous_df = sandbox.before.read(CUSTOMERS).select(
        CUSTOMERS.id, F.struct(*CUSTOMERS.attributes).alias("old")
    )
    return lookup_join(changed_df, previous_df, CUSTOMERS.id, "left").select(
        *CUSTOMERS.key,
        sandbox.previous_id(CUSTOMERS),
        ACTION,
        F.col("old.customer_address").alias("old_address"),
        F.col("customer_address").alias("new_address"),
        F.col("old.customer_birthday").alias("old_birthday"),
        F.col("customer_birthday").alias("new_birthday"),
    )


def merge_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full backlog of staged batches and return the order fact table.

    Rows that received only stale updates are reported as `KEPT`.
    """
    sandbox = Sandbox(spark, data_dir, FACTS)
    merge_fact_backlog(spark, data_dir, sandbox.location)
    return _outcome(sandbox, FACTS).replace(UNCHANGED, KEPT, ACTION)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the address history from the queue and return each customer's addresses with validity intervals."""
    return rebuild_address_history(spark, data_dir, Sandbox(spark).location).read(
        ADDRESS_HISTORY
    )


def _merged_dimension(
    spark: SparkSession, data_dir: str, dimension: Table, rules: LoadRules = LoadRules()
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir, dimension)
    load_dimension(spark, data_dir, sandbox.location, dimension, TRIAL_TIME, rules)
    return _outcome(sandbox, dimension)


def _outcome(sandbox: Sandbox, table: Table) -> DataFrame:
    df = sandbox.current().read_with_actions(table)
    return df.select(
        table.id,
        sandbox.previous_id(table),
        *table.version_columns,
        LOAD_TIMESTAMP,
        ACTION,
    )
