"""Resolve load conflicts by replaying rows from the warehouse's quarantine tables."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.keys import is_complete_key
from stallbook.jobs.load import upsert_affected_rows, resolve_batch_time
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import salted_lookup_join
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.operators.skew import SkewProfile
from stallbook.plans.load import CONFLICT
from stallbook.sources.releases import DraftRelease, Release, Store
from stallbook.sources.tables import (
    ACTION,
    DIMENSIONS,
    HELD_ORDERS,
    INSERTED,
    LOAD_TIMESTAMP,
    UPDATED,
    Table,
)

# Values of the `cause` column: the kind of table whose conflict blocked a row from loading.
FACT, DIMENSION = "fact", "dimension"


def replay_quarantine(
    spark: SparkSession, warehouse_dir: str, batch_time: datetime | None = None
) -> Release:
    """Resolve all quarantined conflicts and load the orders they blocked, without reading an export.

    For each key, keep the version from the latest load and break ties by the greatest attribute values:
    for facts, completion date and then status. Rows written by a later load are not overwritten.
    The selected versions are recorded in `<table>_settled` and the conflicts are removed from quarantine
    in the same release as the four tables, so the replay is idempotent.
    """
    store = Store(spark, warehouse_dir)
    draft = store.draft()
    facts = draft.facts
    tables = (*DIMENSIONS, draft.facts)
    draft.create_missing(HELD_ORDERS, *(table.quarantine for table in tables))
    if all(_conflicts(draft, table).isEmpty() for table in tables):
        return store.current()

    merge_versions = partial(
        _merge_replayed_versions,
        draft,
        batch_time or resolve_batch_time(draft, datetime.now(UTC)),
    )
    counts = run_concurrently(
        spark,
        *(
            partial(merge_versions, table, _conflicts(draft, table))
            for table in DIMENSIONS
        ),
    )
    counts.append(
        merge_versions(
            facts, _conflicts(draft, facts).union(_resolve_held_orders(draft))
        )
    )
    draft.clear(HELD_ORDERS)
    return draft.publish(
        {table.name: table_counts for table, table_counts in zip(tables, counts)}
    )


def _conflicts(draft: DraftRelease, table: Table) -> DataFrame:
    cause = F.lit(DIMENSION if table in DIMENSIONS else FACT).alias("cause")
    return (
        draft.read(table.quarantine)
        .where(F.col("reason") == CONFLICT)
        .select(*table.incoming.columns, cause)
    )


def _resolve_held_orders(draft: DraftRelease) -> DataFrame:
    """Look up dimension ids for the held orders and return distinct facts. The dimension rows must already exist."""
    orders = draft.read(HELD_ORDERS)
    skew = SkewProfile(orders)
    for table, dimension_df in draft.read_all(DIMENSIONS).items():
        orders = salted_lookup_join(
            orders,
            dimension_df.select(*table.key, table.id),
            table.key,
            skew,
            "source_order_id",
        )
    return orders.select(
        *draft.facts.incoming.columns, F.lit(DIMENSION).alias("cause")
    ).distinct()


def _merge_replayed_versions(
    draft: DraftRelease, batch_time: datetime, table: Table, versions: DataFrame
) -> dict[str, int]:
    has_complete_key = is_complete_key(table.key)
    batch_ts = timestamp_literal(batch_time)
    latest_versions = deduplicate_by_rank(
        versions.where(has_complete_key),
        table.key,
        [LOAD_TIMESTAMP, *table.attributes, "cause"],
    )
    draft.add(
        table.settled,
        latest_versions.unionByName(versions.where(~has_complete_key)).withColumn(
            "release", F.lit(draft.number)
        ),
    )

    stored_ts = F.col(f"stored.{LOAD_TIMESTAMP}")
    is_superseded = (stored_ts > F.col(f"incoming.{LOAD_TIMESTAMP}")) & (
        stored_ts < batch_ts
    )
    merged = upsert_affected_rows(
        draft,
        table,
        draft.read_written(table.settled).select(*table.incoming.columns),
        ~is_superseded,
    )
    load_ts = F.when(F.col(ACTION).isin(INSERTED, UPDATED), batch_ts).otherwise(
        F.col(LOAD_TIMESTAMP)
    )
    counts = draft.add(table, merged.withColumn(LOAD_TIMESTAMP, load_ts))
    draft.replace(
        table.quarantine,
        draft.read(table.quarantine).where(F.col("reason") != CONFLICT),
    )
    return {action: counts[action] for action in (INSERTED, UPDATED)}
