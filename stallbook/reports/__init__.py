"""Warehouse reports. Each takes a SparkSession and a data directory and returns a DataFrame."""

from stallbook.reports.changes import (
    affected_customer_history,
    changed_orders,
    classify_changed_customers,
    late_arrivals_by_refresh,
    mart_change_set,
    report_freshness,
)
from stallbook.reports.customers import (
    cohort_retention,
    customer_lifetime_summary,
    customer_rfm_scores,
    customer_spend_trend,
    customer_top_categories,
    customer_top_craftsmen,
    monthly_favourites,
    monthly_measures,
    top_customers_by_month,
)
from stallbook.reports.estimates import (
    approx_active_customers,
    approx_completion_percentiles,
    approx_dominant_accounts,
)
from stallbook.reports.history import (
    product_price_versions,
    staged_orders_address_as_of,
)
from stallbook.reports.orders import (
    open_order_backlog,
    order_details,
    status_transitions,
)
from stallbook.reports.revenue import (
    platform_fee_reconciliation,
    platform_revenue_rollup,
    spend_by_age_band,
)

__all__ = [
    "affected_customer_history",
    "approx_active_customers",
    "approx_completion_percentiles",
    "approx_dominant_accounts",
    "changed_orders",
    "classify_changed_customers",
    "cohort_retention",
    "customer_lifetime_summary",
    "customer_rfm_scores",
    "customer_spend_trend",
    "customer_top_categories",
    "customer_top_craftsmen",
    "late_arrivals_by_refresh",
    "mart_change_set",
    "monthly_favourites",
    "monthly_measures",
    "open_order_backlog",
    "order_details",
    "platform_fee_reconciliation",
    "platform_revenue_rollup",
    "product_price_versions",
    "report_freshness",
    "spend_by_age_band",
    "staged_orders_address_as_of",
    "status_transitions",
    "top_customers_by_month",
]
