"""Streaming upserts from queues of staged rows into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.keys import is_complete_key
from stallbook.jobs.load import merge_into
from stallbook.operators.execution import run_concurrently
from stallbook.operators.merge import incoming_is_greater
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.plans.load import NULL_KEY
from stallbook.sources.releases import DraftRelease, Store
from stallbook.sources.rewrites import append
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CUSTOMERS,
    FACTS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    LOAD_TIMESTAMP,
    Table,
)
from stallbook.streaming.report import (
    LIVE_REPORT,
    build_live_report,
    restate_live_report,
)
from stallbook.streaming.runner import Pace, read_file_stream, publish_batches


def start_fact_merge(
    spark: SparkSession, inbox: str, warehouse_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Merge incoming staged facts into `f_order`. Undated rows go to `staged_facts_set_aside`."""
    return _start_merge(spark, inbox, warehouse_dir, pace, STAGED_FACTS, FACTS)


def start_customer_merge(
    spark: SparkSession, inbox: str, warehouse_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Merge incoming staged customers into `d_customer`. Rows with null keys go to `staged_customers_set_aside`."""
    return _start_merge(spark, inbox, warehouse_dir, pace, STAGED_CUSTOMERS, CUSTOMERS)


def start_queues(
    spark: SparkSession,
    fact_inbox: str,
    customer_inbox: str,
    warehouse_dir: str,
    pace: Pace = Pace(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Merge both queues into one warehouse concurrently and keep its `live_customer_report` up to date.

    New customers get IDs above the maximum ID in the fact queue at startup, so that an order whose
    customer is missing from the dimension cannot accidentally join to a new customer.
    """
    draft = Store(spark, warehouse_dir).draft()
    queued_facts = spark.read.schema(STAGED_FACTS.schema).parquet(fact_inbox)
    max_referenced_id = (
        queued_facts.agg(F.max(F.greatest(*FACTS.foreign_ids))).first()[0] or 0
    )
    if max_referenced_id > draft.highest_id or not draft.has(LIVE_REPORT):
        draft.notes["highest_id"] = max(max_referenced_id, draft.highest_id)
        if not draft.has(LIVE_REPORT):
            build_live_report(draft)
        draft.publish()
    return (
        start_fact_merge(spark, fact_inbox, warehouse_dir, pace),
        start_customer_merge(spark, customer_inbox, warehouse_dir, pace),
    )


def _start_merge(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    pace: Pace,
    source: Table,
    target: Table,
) -> StreamingQuery:
    """Start a stream that upserts the highest-ranked version of each key, by load timestamp and then attributes.

    Taking a maximum makes the result independent of arrival order, duplicates and batch boundaries,
    so the target table is the only state the stream needs.
    """
    rank_columns = [LOAD_TIMESTAMP, *target.attributes]
    has_complete_key = is_complete_key(target.key)

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        latest_rows = deduplicate_by_rank(
            batch_df.where(has_complete_key), target.key, rank_columns
        )
        run_concurrently(
            spark,
            lambda: merge_into(
                draft, target, stash(latest_rows), incoming_is_greater(rank_columns)
            ),
            lambda: append(
                draft,
                source.set_aside,
                batch_df.where(~has_complete_key).withColumn("reason", F.lit(NULL_KEY)),
            ),
        )
        if draft.has(LIVE_REPORT):
            restate_live_report(draft, target)

    return publish_batches(
        read_file_stream(spark, inbox, source, pace),
        f"{target.name}_merge",
        warehouse_dir,
        process_batch,
        pace,
    )
