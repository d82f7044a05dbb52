"""Streaming jobs that monitor the queue of staged facts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import from_micros, timestamp_literal, utc_date
from stallbook.functions.keys import is_complete_key
from stallbook.functions.money import sum_amount
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.sources.releases import DraftRelease, open_tables
from stallbook.sources.rewrites import delete_by_keys
from stallbook.sources.tables import (
    BIGINT,
    DATE,
    FACTS,
    OPEN_STATUSES,
    PRODUCTS,
    STAGED_FACTS,
    LOAD_TIMESTAMP,
    TEXT,
    TIMESTAMP,
    TOTAL,
    Table,
)
from stallbook.streaming.ledger import append_new, define_ledger_table
from stallbook.streaming.runner import Pace, read_file_stream, publish_batches

COUNTED_UPDATES = define_ledger_table(
    STAGED_FACTS, "counted_updates", monthly_by=LOAD_TIMESTAMP
)
DAILY_COUNTS = Table(
    "daily_status_counts",
    {"load_date": DATE, "order_status": TEXT, "updates": BIGINT, "order_money": TOTAL},
)

_LAST_SEEN_SCHEMA = {
    **{column: FACTS.types[column] for column in FACTS.key},
    "order_status": TEXT,
    "last_seen": TIMESTAMP,
}
BATCH_ORDERS = Table("mentioned_orders", _LAST_SEEN_SCHEMA)
OPEN_ORDERS = Table("open_orders", _LAST_SEEN_SCHEMA, restated_by=FACTS.key)
STALLED_ORDERS = Table("stalled_orders", _LAST_SEEN_SCHEMA, restated_by=FACTS.key)


def start_status_counts(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    counts_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the count and total amount of distinct updates by load date and status in `daily_status_counts`.

    Prices are read from `warehouse_dir`. Redelivered batches are never double-counted, however late they arrive.
    """

    def process_batch(draft: DraftRelease, updates: DataFrame) -> None:
        draft.create_missing(DAILY_COUNTS)
        prices = (
            open_tables(spark, warehouse_dir)
            .read(PRODUCTS)
            .select("product_id", "product_price")
        )
        new_updates = append_new(draft, COUNTED_UPDATES, updates)
        product_counts = new_updates.groupBy(
            utc_date(LOAD_TIMESTAMP).alias("load_date"), "order_status", "product_id"
        ).count()
        batch_counts = lookup_join(
            product_counts, prices, "product_id", "left"
        ).selectExpr(
            "load_date",
            "order_status",
            "count AS updates",
            "count * product_price AS order_money",
        )
        grouped = (
            draft.read(DAILY_COUNTS)
            .union(batch_counts)
            .groupBy("load_date", "order_status")
        )
        daily_counts = grouped.agg(
            F.sum("updates").alias("updates"),
            sum_amount("order_money").alias("order_money"),
        )
        draft.replace(DAILY_COUNTS, daily_counts)

    return publish_batches(
        read_file_stream(spark, inbox, STAGED_FACTS, pace),
        "status_counts",
        counts_dir,
        process_batch,
        pace,
    )


def start_stalled_orders(
    spark: SparkSession,
    inbox: str,
    list_dir: str,
    pace: Pace = Pace(),
    patience: timedelta = timedelta(days=14),
) -> StreamingQuery:
    """Maintain `stalled_orders`, the open orders that have had no update for longer than `patience`.

    Inactivity is measured in event time, against the stream's maximum load timestamp. The streaming state
    keeps the latest row of every order, including completed ones, so late data cannot reopen them; the
    output tables hold only open orders. Each micro-batch writes only its own orders and newly stalled ones.
    """
    latest_rows = deduplicate_by_rank(
        read_file_stream(spark, inbox, STAGED_FACTS, pace),
        FACTS.key,
        [LOAD_TIMESTAMP, "order_status"],
    )

    def process_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        draft.create_missing(OPEN_ORDERS, STALLED_ORDERS)
        draft.replace(
            BATCH_ORDERS, batch_df.withColumnRenamed(LOAD_TIMESTAMP, "last_seen")
        )
        batch_orders = draft.read(BATCH_ORDERS)
        batch_event_time = batch_orders.agg(F.unix_micros(F.max("last_seen"))).first()[
            0
        ]
        if batch_event_time is None:
            return
        previous_event_time = draft.notes.get("stream_clock", batch_event_time)
        max_event_time = draft.notes["stream_clock"] = max(
            batch_event_time, previous_event_time
        )

        for table in (OPEN_ORDERS, STALLED_ORDERS):
            delete_by_keys(draft, table, BATCH_ORDERS)
        open_orders = batch_orders.where(
            is_complete_key(FACTS.key) & F.col("order_status").isin(*OPEN_STATUSES)
        )
        candidates = (
            draft.read(OPEN_ORDERS)
            .where(~is_stalled_at(previous_event_time))
            .union(open_orders)
        )
        draft.add(STALLED_ORDERS, candidates.where(is_stalled_at(max_event_time)))
        draft.add(OPEN_ORDERS, open_orders)

    def is_stalled_at(event_time_micros: int) -> Column:
        return F.col("last_seen") < timestamp_literal(
            from_micros(event_time_micros) - patience
        )

    return publish_batches(latest_rows, "stalled_orders", list_dir, process_batch, pace)
