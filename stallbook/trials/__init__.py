"""Sandboxed trial runs for previewing the output of batch and streaming jobs.

Each function runs the real job on the tables at a given location, writes to a new sandbox in the
cluster's shared directory, and returns the stored output. The input tables are never modified.
"""

from stallbook.jobs.backlog import assign_customer_ids
from stallbook.jobs.preview import warehouse_load_preview
from stallbook.trials.loads import (
    check_lost_orders,
    quarantine_replay,
    repair_duplicate_keys,
    resolve_fact_keys,
    stage_sources,
    warehouse_first_load,
    warehouse_load,
    warehouse_load_by_order_id,
    warehouse_load_restart,
    warehouse_load_summary,
    warehouse_load_twice,
    warehouse_unloaded_orders,
)
from stallbook.trials.marts import (
    check_mart_drift,
    craftsman_monthly_report,
    load_log_advance,
    load_then_report,
    mart_backfill_months,
    mart_full_refresh,
    mart_incremental_refresh,
    mart_refresh_restart,
    mart_refresh_status,
    mart_refresh_two_nights,
    published_tables_by_name,
)
from stallbook.trials.merges import (
    customer_address_history,
    merge_craftsmen,
    merge_craftsmen_latest_wins,
    merge_customers,
    merge_customers_on_change,
    merge_fact_batches,
    merge_products,
)
from stallbook.trials.streams import (
    stream_customer_merge,
    stream_daily_status_counts,
    stream_fact_merge,
    stream_mart_refresh,
    stream_queues_to_report,
    stream_source_staging,
    stream_stalled_orders,
    stream_warehouse_load,
)

__all__ = [
    "assign_customer_ids",
    "check_lost_orders",
    "check_mart_drift",
    "craftsman_monthly_report",
    "customer_address_history",
    "load_log_advance",
    "load_then_report",
    "mart_backfill_months",
    "mart_full_refresh",
    "mart_incremental_refresh",
    "mart_refresh_restart",
    "mart_refresh_status",
    "mart_refresh_two_nights",
    "merge_craftsmen",
    "merge_craftsmen_latest_wins",
    "merge_customers",
    "merge_customers_on_change",
    "merge_fact_batches",
    "merge_products",
    "published_tables_by_name",
    "quarantine_replay",
    "repair_duplicate_keys",
    "resolve_fact_keys",
    "stage_sources",
    "stream_customer_merge",
    "stream_daily_status_counts",
    "stream_fact_merge",
    "stream_mart_refresh",
    "stream_queues_to_report",
    "stream_source_staging",
    "stream_stalled_orders",
    "stream_warehouse_load",
    "warehouse_first_load",
    "warehouse_load",
    "warehouse_load_by_order_id",
    "warehouse_load_preview",
    "warehouse_load_restart",
    "warehouse_load_summary",
    "warehouse_load_twice",
    "warehouse_unloaded_orders",
]
