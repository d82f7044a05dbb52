"""Load a source export into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import from_micros, timestamp_literal, to_micros
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import (
    lookup_join,
    find_unmatched_rows,
    salted_lookup_join,
)
from stallbook.operators.merge import merge
from stallbook.operators.sizing import try_broadcast
from stallbook.operators.skew import SkewProfile
from stallbook.plans.export import SourceExport
from stallbook.plans.load import (
    CONFLICT,
    LoadRules,
    dimension_versions,
    fact_versions,
    find_unloaded_orders,
)
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.releases import DraftRelease, Release, Store
from stallbook.sources.rewrites import detach_affected_rows
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    DIMENSIONS,
    FACTS,
    FACTS_BY_ORDER,
    HELD_ORDERS,
    INSERTED,
    LOAD_TIMESTAMP,
    UNLOADED_ORDERS,
    UPDATED,
    WAREHOUSE_TABLES,
    Table,
)

SUMMARY_SCHEMA = (
    "table_name string, accepted long, quarantined long, inserted long, updated long"
)


class MergeConflictError(ValueError):
    """Raised when the export has conflicting versions of a key and `on_conflict` is "fail"."""


@dataclass(frozen=True)
class LoadResult:
    """The published warehouse release and the load's row counts per table."""

    release: Release

    @property
    def counts(self) -> dict[str, dict[str, int]]:
        """Counts by table name: source versions `accepted` and `quarantined`, and rows `inserted` and `updated`."""
        return self.release.notes["status"]

    def __str__(self) -> str:
        lines = [f"Release {self.release.number} is current."]
        for name, counts in sorted(self.counts.items()):
            lines.append(
                f"{name}: "
                + ", ".join(f"{count} {outcome}" for outcome, count in counts.items())
            )
        return "\n".join(lines)

    def summary(self) -> DataFrame:
        """Return the counts as a DataFrame with one row per table."""
        rows = [
            {"table_name": name, **counts}
            for name, counts in sorted(self.counts.items())
        ]
        return create_small_dataframe(self.release.spark, rows, SUMMARY_SCHEMA)


def resolve_batch_time(warehouse: Release, requested_time: datetime) -> datetime:
    """Return `requested_time` if it is after every load timestamp, otherwise the latest timestamp plus one second.

    A refresh only reads rows after its watermark, so a load's timestamp must never precede an earlier load's.
    """
    is_at_or_after = F.col(LOAD_TIMESTAMP) >= timestamp_literal(requested_time)
    timestamp_dfs = [
        warehouse.read(table).select(LOAD_TIMESTAMP).where(is_at_or_after)
        for table in WAREHOUSE_TABLES
        if warehouse.has(table)
    ]
    max_micros = (
        reduce(DataFrame.union, timestamp_dfs)
        .agg(F.unix_micros(F.max(LOAD_TIMESTAMP)))
        .first()[0]
        if timestamp_dfs
        else None
    )
    return (
        from_micros(to_micros(requested_time))
        if max_micros is None
        else from_micros(max_micros) + timedelta(seconds=1)
    )


def stage_and_quarantine(
    draft: DraftRelease, table: Table, validated_df: DataFrame
) -> dict[str, int]:
    """Overwrite `table.incoming` with rows that have no rejection `reason`, and append the rest to the quarantine."""
    draft.clear(table.incoming)
    validated_df = validated_df.withColumn("release", F.lit(draft.number))
    counts = draft.divide(
        table.incoming, table.quarantine, validated_df, F.isnotnull("reason")
    )
    return {"accepted": counts["rows"], "quarantined": counts["aside"]}


def upsert_affected_rows(
    draft: DraftRelease,
    table: Table,
    incoming_df: DataFrame,
    update_condition: Column | None = None,
) -> DataFrame:
    """Detach the affected part of a table and return it with `incoming_df` (already materialized) upserted."""
    if table is FACTS_BY_ORDER:
        existing_df = _backfill_order_ids(
            detach_affected_rows(draft, table, incoming_df, FACTS.key), incoming_df
        )
    else:
        existing_df = detach_affected_rows(draft, table, incoming_df, table.key)
    return merge(existing_df, incoming_df, table, update_condition)


def merge_into(
    draft: DraftRelease,
    table: Table,
    incoming_df: DataFrame,
    update_condition: Column | None = None,
) -> dict[str, int]:
    """Upsert materialized rows into a draft table, rewriting only the affected part."""
    counts = draft.add(
        table, upsert_affected_rows(draft, table, incoming_df, update_condition)
    )
    return {action: counts[action] for action in (INSERTED, UPDATED)}


def _backfill_order_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Give the stored facts that have no source order id the smallest that comes in for the rest of their key."""
    min_ids_df = stash(
        incoming_df.groupBy(*FACTS.key).agg(F.min("source_order_id").alias("first_id"))
    )
    if (broadcast_df := try_broadcast(min_ids_df)) is None:
        joined_df = salted_lookup_join(
            existing_df,
            min_ids_df,
            FACTS.key,
            SkewProfile(existing_df),
            FACTS.id,
            "left",
        )
    else:
        joined_df = lookup_join(existing_df, broadcast_df, FACTS.key, "left")
    return joined_df.withColumn(
        "source_order_id", F.coalesce("source_order_id", "first_id")
    ).drop("first_id")


class WarehouseLoad:
    """A multi-step warehouse load. Changes are not visible to readers until `publish`.

    An interrupted load needs no cleanup: the next one starts from the last release. A retry with the
    same `run_id` skips completed steps and must use the same export and batch time.
    """

    def __init__(
        self,
        store: Store,
        export: SourceExport,
        batch_time: datetime,
        rules: LoadRules = LoadRules(),
        run_id: str | None = None,
    ):
        self.export = export
        self.batch_time = batch_time
        self.rules = rules
        self.draft = store.draft(run_id, "load")
        if rules.by_order_id:
            self.draft.notes["facts_by_order"] = True
        self.counts: dict[str, dict[str, int]] = {}

    def merge_dimensions(self, dimensions: tuple[Table, ...] = DIMENSIONS) -> None:
        """Upsert the given dimensions from the export; by default craftsmen, customers and products."""
        self.counts |= self.draft.step(
            "dimensions", partial(self._merge_dimensions, dimensions)
        )

    def merge_facts(self) -> None:
        """Resolve the export's orders against the merged dimensions and upsert them."""
        self.counts[FACTS.name] = self.draft.step("facts", self._merge_facts)

    def publish(self) -> LoadResult:
        return LoadResult(self.draft.publish(self.counts))

    def run(self) -> LoadResult:
        """Merge the dimensions, merge the facts, then publish the release."""
        self.merge_dimensions()
        self.merge_facts()
        return self.publish()

    def _merge_dimensions(self, dimensions: tuple[Table, ...]) -> dict:
        def merge_dimension(table: Table) -> tuple[str, dict]:
            staging_counts = self._admit(
                table,
                dimension_versions(self.export, table, self.batch_time, self.rules),
            )
            return table.name, staging_counts | self._merge(table)

        return dict(
            run_concurrently(
                self.draft.spark,
                *(partial(merge_dimension, table) for table in dimensions),
            )
        )

    def _merge_facts(self) -> dict:
        return run_concurrently(
            self.draft.spark, self._merge_resolved_orders, self._hold_waiting_orders
        )[0]

    def _merge_resolved_orders(self) -> dict:
        draft, fact_table = self.draft, self.draft.facts
        resolved_df = stash(self.export.resolve(draft.read_all(DIMENSIONS), how="left"))
        hot_keys = SkewProfile(resolved_df).hot(fact_table.key)
        staging_counts = self._admit(
            fact_table,
            fact_versions(resolved_df, hot_keys, self.batch_time, self.rules),
        )
        unloaded_df = find_unloaded_orders(
            self.export,
            resolved_df,
            hot_keys,
            draft.read_written(fact_table.quarantine),
        )
        merge_counts, _ = run_concurrently(
            draft.spark,
            partial(self._merge, fact_table),
            partial(draft.replace, UNLOADED_ORDERS, unloaded_df),
        )
        return staging_counts | merge_counts

    def _hold_waiting_orders(self) -> None:
        """Hold orders for later replay when their dimension row is missing only because of a key conflict."""
        draft = self.draft
        draft.create_missing(HELD_ORDERS)
        if any(draft.own_folders(table.quarantine) for table in DIMENSIONS):
            missing_keys = {
                table: find_unmatched_rows(
                    self._conflicts(table), draft.read(table), table.key
                )
                for table in DIMENSIONS
            }
            pending_df = self.export.orders_waiting_for(missing_keys).withColumnRenamed(
                "order_id", "source_order_id"
            )
            draft.add(
                HELD_ORDERS,
                pending_df.withColumn(
                    LOAD_TIMESTAMP, timestamp_literal(self.batch_time)
                ),
            )

    def _conflicts(self, table: Table) -> DataFrame:
        """Return the keys with conflicting versions in this load."""
        quarantined_df = self.draft.read_written(table.quarantine)
        return (
            quarantined_df.where(F.col("reason") == CONFLICT)
            .select(*table.key)
            .distinct()
        )

    def _admit(self, table: Table, validated_df: DataFrame) -> dict[str, int]:
        counts = stage_and_quarantine(self.draft, table, validated_df)
        if self.rules.on_conflict == "fail" and (
            example := self._conflicts(table).first()
        ):
            raise MergeConflictError(
                f"Several versions for a key of {table.name}, such as {example.asDict()}."
            )
        return counts

    def _merge(self, table: Table) -> dict[str, int]:
        return merge_into(
            self.draft,
            table,
            self.draft.read(table.incoming),
            self.rules.update_if(table),
        )


def load_warehouse(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    batch_time: datetime,
    rules: LoadRules = LoadRules(),
    run_id: str | None = None,
) -> LoadResult:
    """Merge an export into the warehouse, creating the warehouse if needed, and publish the result.

    The four warehouse tables are published together with the auxiliary tables. `<table>_incoming` holds
    the versions merged by this load, and `unloaded_orders` its source rows that produced no fact.
    `<table>_quarantine` and `held_orders` accumulate rows across loads until a replay resolves them.

    If this `run_id` has already been published, return its result without making any changes.
    """
    store = Store(spark, warehouse_dir)
    if existing_release := store.published(run_id, "load"):
        return LoadResult(existing_release)
    return WarehouseLoad(
        store, SourceExport.at(spark, export_dir), batch_time, rules, run_id
    ).run()


def load_dimension(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    dimension: Table,
    batch_time: datetime,
    rules: LoadRules = LoadRules(),
) -> LoadResult:
    """Merge one dimension from an export and publish it with its auxiliary tables, leaving the facts unchanged."""
    load = WarehouseLoad(
        Store(spark, warehouse_dir),
        SourceExport.at(spark, export_dir),
        batch_time,
        rules,
    )
    load.merge_dimensions((dimension,))
    return load.publish()
