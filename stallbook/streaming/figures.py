"""Streaming job that incrementally maintains monthly customer metrics.

The median and top craftsman cannot be updated from their previous values, so they are derived from
two additive aggregates: order counts by completion time and by craftsman. Each micro-batch updates
the counts and metrics of its own customers, without rereading facts or rewriting other customers' rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import report_period
from stallbook.functions.money import platform_fee, sum_amount
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import lookup_join
from stallbook.operators.medians import aggregate_with_median
from stallbook.operators.ranking import top_by_count
from stallbook.plans.report import METRIC_INPUT_COLUMNS, MEDIAN_COLUMN, count_status
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import DraftRelease, open_tables
from stallbook.sources.rewrites import append_and_read_back, delete_by_keys
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    BIGINT,
    DATE,
    DAYS,
    DIMENSIONS,
    DONE,
    FACTS,
    INT,
    TEXT,
    TOTAL,
    Table,
)
from stallbook.streaming.runner import Pace, read_file_stream, publish_batches

LIVE_METRICS = Table(
    "live_customer_figures",
    {
        "customer_id": BIGINT,
        "report_period": TEXT,
        "count_order": BIGINT,
        "customer_money": TOTAL,
        "platform_money": BIGINT,
        "count_order_done": BIGINT,
        "median_time_order_completed": DAYS,
        "top_craftsman_id": BIGINT,
    },
    restated_by=("customer_id",),
)
DURATION_COUNTS = Table(
    "duration_tallies",
    {
        "customer_id": BIGINT,
        "month": DATE,
        "days": INT,
        "orders": BIGINT,
        "count_order_done": BIGINT,
        "money": TOTAL,
    },
    key=("customer_id", "month", "days"),
    restated_by=("customer_id",),
)
CRAFTSMAN_COUNTS = Table(
    "craftsman_tallies",
    {"customer_id": BIGINT, "craftsman_id": BIGINT, "orders": BIGINT},
    key=("customer_id", "craftsman_id"),
    restated_by=("customer_id",),
)

# Customer IDs in the latest micro-batch.
BATCH_CUSTOMERS = Table("batch_customers", {"customer_id": BIGINT})


def start_live_figures(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    figures_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Keep `live_customer_figures` equal to a batch report over all received facts, including late arrivals.

    Each input row counts as a new order. Dimensions are read from `warehouse_dir`.
    """

    def process_batch(draft: DraftRelease, facts: DataFrame) -> None:
        warehouse = Warehouse(
            facts, open_tables(spark, warehouse_dir).read_all(DIMENSIONS)
        )
        orders = warehouse.dated().orders(
            *METRIC_INPUT_COLUMNS, "craftsman_id", shared=True
        )
        order_count = F.count("*").alias("orders")
        total_amount = sum_amount("product_price").alias("money")
        duration_counts = orders.groupBy(*DURATION_COUNTS.key).agg(
            order_count, count_status(DONE), total_amount
        )
        craftsman_counts = orders.groupBy(*CRAFTSMAN_COUNTS.key).agg(order_count)
        if draft.has(LIVE_METRICS):
            # Replace all months for these customers, since a new top craftsman affects every month.
            craftsman_counts = stash(craftsman_counts)
            draft.replace(
                BATCH_CUSTOMERS, craftsman_counts.select("customer_id").distinct()
            )
            delete_by_keys(draft, LIVE_METRICS, BATCH_CUSTOMERS)
        updated_counts = run_concurrently(
            spark,
            partial(_update_counts, draft, DURATION_COUNTS, duration_counts),
            partial(_update_counts, draft, CRAFTSMAN_COUNTS, craftsman_counts),
        )
        draft.add(LIVE_METRICS, _compute_metrics(*updated_counts))

    return publish_batches(
        read_file_stream(spark, inbox, FACTS, pace),
        "live_figures",
        figures_dir,
        process_batch,
        pace,
    )


def _update_counts(draft: DraftRelease, tallies: Table, added: DataFrame) -> DataFrame:
    """Add the batch's counts to the stored totals and return the updated rows for its customers."""
    if draft.has(tallies):
        existing_counts = lookup_join(
            draft.read(tallies), draft.read(BATCH_CUSTOMERS), "customer_id", "left_semi"
        )
        sum_exprs = (F.sum(name).alias(name) for name in tallies.attributes)
        added = existing_counts.unionByName(added).groupBy(*tallies.key).agg(*sum_exprs)
        delete_by_keys(draft, tallies, BATCH_CUSTOMERS)
    return append_and_read_back(draft, tallies, added)


def _compute_metrics(
    duration_counts: DataFrame, craftsman_counts: DataFrame
) -> DataFrame:
    metrics = aggregate_with_median(
        duration_counts.repartition("customer_id"),
        ["customer_id", "month"],
        "days",
        "orders",
        MEDIAN_COLUMN,
        report_period("month").alias("report_period"),
        F.sum("orders").alias("count_order"),
        sum_amount("money").alias("customer_money"),
        platform_fee(sum_amount("money")).alias("platform_money"),
        F.sum("count_order_done").alias("count_order_done"),
    )
    order_counts = craftsman_counts.groupBy(
        "customer_id", F.col("craftsman_id").alias("top_craftsman_id")
    ).agg(F.sum("orders").alias("orders"))
    top_craftsmen = top_by_count(
        order_counts, ["customer_id"], "top_craftsman_id", "orders", keep_ties=False
    )
    return metrics.join(top_craftsmen, "customer_id").select(*LIVE_METRICS.columns)
