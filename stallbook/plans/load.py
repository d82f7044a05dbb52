"""Determine which source rows a load can merge and why the others are rejected."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.keys import is_complete_key
from stallbook.operators.joins import find_unmatched_rows, null_safe_lookup_join
from stallbook.operators.merge import find_conflicting_keys, any_column_changed
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.operators.sizing import is_auto_broadcastable
from stallbook.operators.skew import HotKeys
from stallbook.plans.export import POSITION, SourceExport
from stallbook.sources.tables import FACTS, SOURCE_IDS, LOAD_TIMESTAMP, Table

# Rejection reasons for source rows.
CONFLICT, NULL_KEY = "conflict", "null_key"


@dataclass(frozen=True)
class LoadRules:
    """Options that control how a load merges source rows.

    on_conflict: how to handle a key with several versions in the export. "quarantine" merges
        none of them; "fail" aborts the load; "latest" merges the version from the most recent order
        (for a fact: the latest completion date, then the greatest status).
    insert_null_keys: a key containing a null never matches, so every load inserts it again. False
        quarantines such rows instead.
    stamp_unchanged: whether to update the load timestamp of matched rows that are otherwise unchanged.
        Every order referencing an updated row counts as changed, so False keeps the next refresh small.
    by_order_id: add the source order id to the fact key, so that otherwise identical same-day orders
        remain separate facts. An existing fact without an order id gets the smallest incoming one for
        its key. The warehouse then uses the extended key for all later loads.
    """

    on_conflict: Literal["quarantine", "fail", "latest"] = "quarantine"
    insert_null_keys: bool = True
    stamp_unchanged: bool = True
    by_order_id: bool = False

    def __post_init__(self):
        if self.on_conflict not in ("quarantine", "fail", "latest"):
            raise ValueError(f"Unknown rule for conflicts: {self.on_conflict!r}.")

    def update_if(self, table: Table) -> Column | None:
        return None if self.stamp_unchanged else any_column_changed(table.attributes)


def with_rejection_reason(
    versions: DataFrame, hot_keys: HotKeys, insert_null_keys: bool = True
) -> DataFrame:
    """Add the `reason` for excluding each distinct row from a merge on `hot_keys.key`; null for accepted rows."""
    if hot_keys or is_auto_broadcastable(versions):
        conflicts = find_conflicting_keys(versions, hot_keys.key).select(
            *hot_keys.key, F.lit(CONFLICT).alias("reason")
        )
        flagged_df = null_safe_lookup_join(versions, conflicts, hot_keys, "*", "left")
    else:
        # Use a window: the join would shuffle the rows and each key twice more, and no key is too large for one task.
        is_duplicate_key = F.count("*").over(Window.partitionBy(*hot_keys.key)) > 1
        flagged_df = versions.withColumn(
            "reason", F.when(is_complete_key(hot_keys.key) & is_duplicate_key, CONFLICT)
        )
    if insert_null_keys:
        return flagged_df
    return flagged_df.withColumn(
        "reason",
        F.when(is_complete_key(hot_keys.key), F.col("reason")).otherwise(NULL_KEY),
    )


def dimension_versions(
    export: SourceExport, dimension: Table, batch_time: datetime, rules: LoadRules
) -> DataFrame:
    """Return the export's versions of a dimension's members with a rejection reason and load timestamp."""
    versions = export.versions(dimension)
    if rules.on_conflict == "latest":
        versions = export.latest_versions(dimension).union(
            versions.where(~is_complete_key(dimension.key))
        )
    return with_rejection_reason(
        versions, export.hot_keys(dimension), rules.insert_null_keys
    ).withColumn(LOAD_TIMESTAMP, timestamp_literal(batch_time))


def fact_versions(
    resolved_orders: DataFrame,
    hot_keys: HotKeys,
    batch_time: datetime,
    rules: LoadRules,
) -> DataFrame:
    """Return distinct facts with a rejection reason and load timestamp. `hot_keys` holds the fact key and its hot values."""
    versions = resolved_orders.where(is_complete_key(FACTS.foreign_ids)).select(
        *hot_keys.key, *FACTS.attributes
    )
    # Without hot keys, a single shuffle by key covers both deduplication and conflict detection.
    versions = (
        versions
        if hot_keys or is_auto_broadcastable(versions)
        else versions.repartition(*hot_keys.key)
    ).distinct()
    if rules.on_conflict == "latest":
        has_complete_key = is_complete_key(hot_keys.key)
        latest_df = deduplicate_by_rank(
            versions.where(has_complete_key), hot_keys.key, FACTS.attributes
        )
        versions = latest_df.unionByName(versions.where(~has_complete_key))
    return with_rejection_reason(versions, hot_keys, rules.insert_null_keys).withColumn(
        LOAD_TIMESTAMP, timestamp_literal(batch_time)
    )


def find_unloaded_orders(
    export: SourceExport,
    resolved_orders: DataFrame,
    hot_keys: HotKeys,
    quarantined_facts: DataFrame,
) -> DataFrame:
    """Return one row per source order row that produced no accepted fact, with the `reason`.

    The reasons are those of `SourceExport.lost_orders`, plus `quarantined_key` (the dimension row is
    missing because of a conflict) and `quarantined_fact`.
    """
    rejected_keys = quarantined_facts.select(
        *hot_keys.key, F.lit("quarantined_fact").alias("_refusal")
    ).distinct()
    flagged_df = null_safe_lookup_join(
        resolved_orders, rejected_keys, hot_keys, POSITION, "left"
    )
    is_accepted = F.isnull("_refusal") & is_complete_key(FACTS.foreign_ids)
    rejected_df = flagged_df.where(~is_accepted).drop(*FACTS.foreign_ids).distinct()
    unloaded_df = find_unmatched_rows(
        rejected_df, flagged_df.where(is_accepted), POSITION
    )
    unloaded_df = unloaded_df.withColumns(
        {name: F.col(renamed) for name, renamed in SOURCE_IDS.items()}
    )
    reason = F.coalesce("reason", "_refusal", F.lit("quarantined_key"))
    return export.explain_losses(unloaded_df).withColumn("reason", reason)
