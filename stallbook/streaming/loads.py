"""Streaming ingestion of source orders."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.keys import is_complete_key
from stallbook.jobs.load import merge_into, resolve_batch_time
from stallbook.operators.execution import run_concurrently
from stallbook.operators.merge import incoming_is_greater
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.plans.export import SourceExport
from stallbook.plans.load import NULL_KEY
from stallbook.sources.releases import DraftRelease, Release, open_tables
from stallbook.sources.rewrites import append
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    STAGED_ORDERS,
    LOAD_TIMESTAMP,
    WAREHOUSE_TABLES,
    Table,
)
from stallbook.streaming.ledger import append_new, define_ledger_table
from stallbook.streaming.runner import Pace, read_file_stream, publish_batches

STREAMED_ORDERS = define_ledger_table(
    STAGED_ORDERS, "streamed_orders", monthly_by="order_created_date"
)

# Columns of the four natural keys that are present on the order row itself.
_ORDER_KEYS = (*CRAFTSMEN.key, *PRODUCTS.key, "order_created_date")


def start_order_staging(
    spark: SparkSession,
    inbox: str,
    export_dir: str,
    staging_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Join incoming orders to the customers in `export_dir` and append them to `streamed_orders`.

    Exact duplicates of staged rows are dropped; all distinct rows of the same order are kept.
    """

    def process_batch(draft: DraftRelease, orders: DataFrame) -> None:
        staged = SourceExport(
            orders, _read_source_customers(spark, export_dir)
        ).staged_once()
        append_new(draft, STREAMED_ORDERS, staged.select(*STAGED_ORDERS.columns))

    return publish_batches(
        read_file_stream(spark, inbox, SOURCE_ORDERS, pace),
        "order_staging",
        staging_dir,
        process_batch,
        pace,
    )


def start_warehouse_load(
    spark: SparkSession,
    inbox: str,
    export_dir: str,
    warehouse_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Join incoming orders to the customers in `export_dir` and upsert them into all four warehouse tables.

    A streamed fact overwrites any version stored before the stream started. Streamed versions of a
    fact are ranked by latest completion date, then greatest status, so arrival order does not
    matter. Rows with no matching customer or a null key column go to `staged_orders_set_aside`.
    """

    def process_batch(draft: DraftRelease, orders: DataFrame) -> None:
        draft.create_missing(*WAREHOUSE_TABLES)
        if not get_first_stream_timestamp(draft):
            draft.notes["streamed_since"] = resolve_batch_time(
                draft, datetime.now(UTC)
            ).isoformat()
        stream_start = get_first_stream_timestamp(draft)
        load_timestamp = timestamp_literal(max(stream_start, datetime.now(UTC)))

        def upsert(
            table: Table, versions: DataFrame, update_condition: Column | None = None
        ) -> None:
            merge_into(
                draft,
                table,
                stash(versions).withColumn(LOAD_TIMESTAMP, load_timestamp),
                update_condition,
            )

        # Materialize the batch so the input files are read once. The five steps below read their columns from the copy.
        orders = stash(orders)
        customers = _read_source_customers(spark, export_dir)
        valid_export = SourceExport(
            orders.where(is_complete_key(_ORDER_KEYS)),
            customers.where(is_complete_key(CUSTOMERS.key)),
        )
        run_concurrently(
            spark,
            partial(
                append,
                draft,
                STAGED_ORDERS.set_aside,
                _find_invalid_orders(SourceExport(orders, customers)),
            ),
            *(
                partial(upsert, dimension, valid_export.latest_versions(dimension))
                for dimension in DIMENSIONS
            ),
        )
        facts = deduplicate_by_rank(
            valid_export.resolve(draft.read_all(DIMENSIONS)),
            FACTS.key,
            FACTS.attributes,
        )
        upsert(
            FACTS,
            facts,
            (F.col(f"stored.{LOAD_TIMESTAMP}") < timestamp_literal(stream_start))
            | incoming_is_greater(FACTS.attributes),
        )

    return publish_batches(
        read_file_stream(spark, inbox, SOURCE_ORDERS, pace),
        "warehouse_load",
        warehouse_dir,
        process_batch,
        pace,
    )


def get_first_stream_timestamp(warehouse: Release) -> datetime | None:
    """Return the streaming load's first load timestamp, or None if it has never run on this warehouse."""
    stream_start = warehouse.notes.get("streamed_since")
    return datetime.fromisoformat(stream_start) if stream_start else None


def _read_source_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return open_tables(spark, export_dir).read(SOURCE_CUSTOMERS)


def _find_invalid_orders(export: SourceExport) -> DataFrame:
    invalid_orders = export.staged_once("left").where(
        ~is_complete_key([*_ORDER_KEYS, *CUSTOMERS.key])
    )
    return invalid_orders.withColumn(
        "reason", F.when(F.col("has_customer"), NULL_KEY).otherwise("no_customer")
    )
