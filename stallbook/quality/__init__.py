"""Data quality checks. Each takes a SparkSession and the location of the tables and returns its findings."""

from stallbook.quality.export import (
    check_merge_conflicts,
    collapsed_orders,
    source_profile,
)
from stallbook.quality.mart import check_mart_constraints, check_report_grain
from stallbook.quality.warehouse import (
    check_order_facts,
    check_warehouse_keys,
    orders_per_customer,
    reconcile_source_to_warehouse,
)

__all__ = [
    "check_mart_constraints",
    "check_merge_conflicts",
    "check_order_facts",
    "check_report_grain",
    "check_warehouse_keys",
    "collapsed_orders",
    "orders_per_customer",
    "reconcile_source_to_warehouse",
    "source_profile",
]
