"""Process the backlog of staged batches that have not been merged yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.keys import is_complete_key
from stallbook.jobs.load import LoadResult, stage_and_quarantine, merge_into
from stallbook.operators.joins import find_unmatched_rows
from stallbook.operators.merge import incoming_is_greater
from stallbook.operators.ordered import with_consecutive_ids
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.operators.skew import SkewProfile
from stallbook.plans.load import with_rejection_reason
from stallbook.sources.releases import Store, open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CUSTOMERS,
    FACTS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    LOAD_TIMESTAMP,
)


def merge_fact_backlog(
    spark: SparkSession, queue_dir: str, warehouse_dir: str, run_id: str | None = None
) -> LoadResult:
    """Merge all queued fact batches at once, so an older batch never overwrites a newer one.

    Rows with the same load timestamp form a batch. Conflicting versions of a key within a batch are
    quarantined. The latest remaining row per key overwrites existing rows with an earlier timestamp.
    Undated rows never match and are always inserted, so pass a `run_id` to make retries idempotent:
    rerunning an already published `run_id` is a no-op.
    """
    store = Store(spark, warehouse_dir)
    if existing_release := store.published(run_id, "backlog"):
        return LoadResult(existing_release)
    queued_df = open_tables(spark, queue_dir).read(STAGED_FACTS)
    draft = store.draft(run_id, "backlog")
    staging_counts = stage_and_quarantine(
        draft,
        FACTS,
        with_rejection_reason(
            queued_df.distinct(),
            SkewProfile(queued_df).hot([*FACTS.key, LOAD_TIMESTAMP]),
        ),
    )
    valid_df = draft.read(FACTS.incoming)
    has_complete_key = is_complete_key(FACTS.key)
    latest_df = deduplicate_by_rank(
        valid_df.where(has_complete_key), FACTS.key, [LOAD_TIMESTAMP, *FACTS.attributes]
    )
    merge_counts = merge_into(
        draft,
        FACTS,
        stash(latest_df.unionByName(valid_df.where(~has_complete_key))),
        incoming_is_greater([LOAD_TIMESTAMP]),
    )
    return LoadResult(draft.publish({FACTS.name: staging_counts | merge_counts}))


def assign_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to queued customers missing from the dimension, ordered by name and email.

    Numbering continues from the dimension's maximum id and depends only on the set of keys.
    """
    tables = open_tables(spark, data_dir)
    customers_df = tables.read(CUSTOMERS)
    key_columns = CUSTOMERS.key
    queued_df = (
        tables.read(STAGED_CUSTOMERS)
        .where(is_complete_key(key_columns))
        .select(*key_columns)
        .distinct()
    )
    max_id = customers_df.agg({CUSTOMERS.id: "max"}).first()[0] or 0
    return with_consecutive_ids(
        find_unmatched_rows(queued_df, customers_df, key_columns),
        CUSTOMERS.id,
        max_id,
        key_columns,
    )
