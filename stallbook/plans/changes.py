"""Detection of warehouse changes since the report's watermark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal, utc_midnight
from stallbook.operators.sizing import (
    broadcast_limit,
    is_auto_broadcastable,
    measure_total_bytes,
)
from stallbook.plans.star import Warehouse, dimension_timestamp_column
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import CUSTOMERS, DIMENSIONS, LOAD_LOG, LOAD_TIMESTAMP

# Watermark for a report that has never been loaded.
INITIAL_WATERMARK = date(1900, 1, 1)

DIMENSION_TIMESTAMP_COLUMNS = tuple(
    dimension_timestamp_column(dimension) for dimension in DIMENSIONS
)
ALL_TIMESTAMP_COLUMNS = (LOAD_TIMESTAMP, *DIMENSION_TIMESTAMP_COLUMNS)


def get_watermark(load_log: DataFrame) -> date:
    """Return the latest date in the load log. Rows loaded after the start of that day count as unreported."""
    latest = load_log.select(LOAD_TIMESTAMP).orderBy(F.desc(LOAD_TIMESTAMP)).first()
    return latest[LOAD_TIMESTAMP] if latest else INITIAL_WATERMARK


def read_watermark(spark: SparkSession, location: str) -> date:
    """Read the watermark from the load log at `location`."""
    return get_watermark(open_tables(spark, location).read(LOAD_LOG))


def with_log_entry(load_log: DataFrame, load_date: date) -> DataFrame:
    """Return the load log with a new row for the next id and `load_date`. With one row per run, it fits in a single file."""
    last_entry = load_log.select("id").orderBy(F.desc("id")).first()
    new_entry = {
        "id": last_entry.id + 1 if last_entry else 1,
        LOAD_TIMESTAMP: load_date,
    }
    return load_log.union(
        create_small_dataframe(load_log.sparkSession, [new_entry], LOAD_LOG.schema)
    ).coalesce(1)


def is_after_watermark(
    watermark: date | datetime, timestamp_col: Column | str = LOAD_TIMESTAMP
) -> Column:
    """Build a predicate for timestamps strictly after the watermark. A date is treated as midnight UTC."""
    cutoff = watermark if isinstance(watermark, datetime) else utc_midnight(watermark)
    return (
        F.col(timestamp_col) if isinstance(timestamp_col, str) else timestamp_col
    ) > timestamp_literal(cutoff)


def latest_load_timestamp() -> Column:
    """Return an order's latest load timestamp across its fact and dimension rows."""
    return F.greatest(*ALL_TIMESTAMP_COLUMNS)


def orders_changed_since(
    warehouse: Warehouse, watermark: date | datetime, *columns: str
) -> DataFrame:
    """Return `columns` and the four load timestamps for orders with any of those timestamps after the watermark."""
    return (
        _prune_unchanged_facts(warehouse, watermark)
        .orders(*columns, *ALL_TIMESTAMP_COLUMNS)
        .where(is_after_watermark(watermark, latest_load_timestamp()))
    )


def changes_by_customer(
    warehouse: Warehouse, watermark: date | datetime, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Summarize `orders_changed_since` per customer as a `changed_orders` count and `loaded_at`, the latest of `timestamp_cols`.

    Facts are aggregated per customer before the join to the customer dimension, so both cases are computed:
    if the customer row changed, all their orders count; otherwise only the changed orders do.
    """
    customer_ts_col = dimension_timestamp_column(CUSTOMERS)
    sale_ts_cols = [name for name in ALL_TIMESTAMP_COLUMNS if name != customer_ts_col]
    is_changed = is_after_watermark(watermark, F.greatest(*sale_ts_cols))
    latest_ts = F.greatest(
        *(name for name in timestamp_cols if name != customer_ts_col)
    )
    sales = _prune_unchanged_facts(warehouse, watermark).sales(
        CUSTOMERS.id, *sale_ts_cols
    )
    customer_stats = sales.groupBy(CUSTOMERS.id).agg(
        F.count("*").alias("orders"),
        F.max(latest_ts).alias("newest"),
        F.count_if(is_changed).alias("changed"),
        F.max(F.when(is_changed, latest_ts)).alias("newest_changed"),
    )
    changed_count = F.when(is_after_watermark(watermark), F.col("orders")).otherwise(
        F.col("changed")
    )
    loaded_at = F.when(is_after_watermark(watermark), F.col("newest")).otherwise(
        F.col("newest_changed")
    )
    affected_customers = customer_stats.join(
        warehouse.customers.select(CUSTOMERS.id, LOAD_TIMESTAMP), CUSTOMERS.id
    ).where(changed_count > 0)
    return affected_customers.groupBy(CUSTOMERS.id).agg(
        F.sum(changed_count).alias("changed_orders"),
        F.max(
            F.greatest(loaded_at, LOAD_TIMESTAMP)
            if customer_ts_col in timestamp_cols
            else loaded_at
        ).alias("loaded_at"),
    )


def _prune_unchanged_facts(
    warehouse: Warehouse, watermark: date | datetime
) -> Warehouse:
    """Return the warehouse without facts known to be unchanged, if filtering them early is worthwhile.

    A predicate spanning four tables cannot be pushed below their joins. However, usually only a few dimension
    rows have changed. If their measured size confirms this, their ids are broadcast to filter the facts during
    the scan, so only changed facts are shuffled.
    """
    if all(
        is_auto_broadcastable(dim_df.select(table.id, LOAD_TIMESTAMP))
        for table, dim_df in warehouse.dimensions.items()
    ):
        return warehouse
    facts = warehouse.facts
    is_changed = is_after_watermark(watermark)
    for table, dim_df in warehouse.dimensions.items():
        changed_ids = dim_df.where(is_after_watermark(watermark)).select(
            table.id, F.lit(True).alias(f"_new_{table.id}")
        )
        if measure_total_bytes(changed_ids) > broadcast_limit(changed_ids):
            return warehouse
        facts = facts.join(F.broadcast(changed_ids), table.id, "left")
        is_changed |= F.col(f"_new_{table.id}")
    return warehouse.with_facts(
        facts.where(is_changed).select(*warehouse.facts.columns)
    )
