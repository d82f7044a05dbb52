"""Monthly customer report stored in the warehouse and updated in the same release as its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import sum_amount
from stallbook.plans.report import count_status
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import DraftRelease
from stallbook.sources.rewrites import delete_by_keys
from stallbook.sources.tables import (
    ACTION,
    BIGINT,
    DATE,
    DONE,
    INSERTED,
    TEXT,
    TOTAL,
    UPDATED,
    Table,
)

LIVE_REPORT = Table(
    "live_customer_report",
    {
        "customer_id": BIGINT,
        "report_period": TEXT,
        "customer_address": TEXT,
        "customer_birthday": DATE,
        "count_order": BIGINT,
        "customer_money": TOTAL,
        "count_order_done": BIGINT,
        "count_order_not_done": BIGINT,
    },
    restated_by=("customer_id",),
)
RESTATED_CUSTOMERS = Table("restated_customers", {"customer_id": BIGINT})


def build_live_report(draft: DraftRelease) -> None:
    draft.replace(LIVE_REPORT, _compute_report(Warehouse.of(draft)))


def restate_live_report(draft: DraftRelease, merged_table: Table) -> None:
    """Recompute the report for customers whose rows the draft just inserted or updated in `merged_table`.

    Changes are detected by merge action rather than load timestamp, so late-arriving rows are included.
    """
    changed_rows = draft.read_written(merged_table).where(
        F.col(ACTION).isin(INSERTED, UPDATED)
    )
    if draft.replace(RESTATED_CUSTOMERS, changed_rows.select("customer_id").distinct())[
        "rows"
    ]:
        delete_by_keys(draft, LIVE_REPORT, RESTATED_CUSTOMERS)
        filtered_warehouse = Warehouse.of(draft).joined(
            draft.read(RESTATED_CUSTOMERS), "customer_id", "left_semi"
        )
        draft.add(LIVE_REPORT, _compute_report(filtered_warehouse))


def _compute_report(warehouse: Warehouse) -> DataFrame:
    sales = warehouse.dated().sales(
        "customer_id", "month", "order_status", "product_price"
    )
    metrics = sales.groupBy("customer_id", "month").agg(
        report_period("month").alias("report_period"),
        F.count("*").alias("count_order"),
        sum_amount("product_price").alias("customer_money"),
        count_status(DONE),
        F.count_if(F.col("order_status") != DONE).alias("count_order_not_done"),
    )
    return metrics.join(warehouse.customers, "customer_id")
