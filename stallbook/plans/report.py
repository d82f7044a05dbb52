"""Build the monthly customer report. Shared by full and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import mean_price, platform_fee, sum_amount
from stallbook.operators.medians import aggregate_with_median
from stallbook.operators.ranking import (
    weighted_most_frequent_per_column,
    most_frequent,
    most_frequent_per_column,
)
from stallbook.operators.skew import SALT, SkewProfile
from stallbook.plans.changes import DIMENSION_TIMESTAMP_COLUMNS
from stallbook.plans.star import Warehouse, dimension_timestamp_column
from stallbook.sources.tables import (
    CUSTOMERS,
    DONE,
    MONTHLY_METRICS,
    MART,
    MART_AMOUNTS,
    MART_NULLABLE,
    LOAD_TIMESTAMP,
    STATUSES,
)

FAVOURITE_COLUMNS = ("top_product_category", "top_craftsman_id")
MEDIAN_COLUMN = "median_time_order_completed"

# The sales columns required by `aggregate_monthly_metrics`.
METRIC_INPUT_COLUMNS = ("customer_id", "month", "days", "order_status", "product_price")


@dataclass(frozen=True)
class ReportShape:
    """Options for selecting the favourite category and craftsman.

    keep_ties: True repeats a month for every combination of tied category and tied craftsman, so
        sums over the mart overcount. False gives one row per customer and month; ties go to the
        smallest value.
    favourites_per: "customer" counts all of a customer's orders, "month" only that month's.
    """

    keep_ties: bool = False
    favourites_per: Literal["customer", "month"] = "customer"

    def __post_init__(self):
        if self.favourites_per not in ("customer", "month"):
            raise ValueError(
                f"Favourites are per customer or per month, not {self.favourites_per!r}."
            )

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a report row."""
        return [*MART.key, *(FAVOURITE_COLUMNS if self.keep_ties else ())]


def status_column(status: str) -> str:
    """Return the name of the report column that counts orders with this status."""
    return f"count_order_{status.replace(' ', '_')}"


def count_status(status: str) -> Column:
    """Count orders with exactly this status, aliased to the report column name."""
    return F.count_if(F.col("order_status") == status).alias(status_column(status))


def money_metrics(spend: Column, priced_order_count: Column) -> list[Column]:
    """Return spend, platform fee and mean price, aliased to their report column names."""
    return [
        spend.alias("customer_money"),
        platform_fee(spend).alias("platform_money"),
        mean_price(spend, priced_order_count).alias("avg_price_order"),
    ]


def aggregate_monthly_metrics(
    sales: DataFrame, skew: SkewProfile, max_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spend, fee, prices, completion time, status counts and maxima of `max_columns` by customer and `month`.

    Sales are shuffled once, by customer, so downstream joins on customer do not reshuffle the result.
    Hot customers are pre-aggregated to one row per month, duration and status.
    """
    status_literals = ", ".join(f"'{status}'" for status in STATUSES)
    metric_inputs = sales.selectExpr(
        "customer_id",
        "month",
        "days",
        f"array_position(array({status_literals}), order_status) AS stage",
        "1L AS orders",
        "if(product_price IS NULL, 0L, 1L) AS priced",
        "product_price AS money",
        *max_columns,
    )
    partial_aggs = {
        "orders": F.sum,
        "priced": F.sum,
        "money": F.sum,
        **dict.fromkeys(max_columns, F.max),
    }
    metric_inputs = skew.deal(
        skew.hot(["customer_id"]).condense(metric_inputs, **partial_aggs), "customer_id"
    )

    status_predicates = {
        status_column(status): f"stage = {position}"
        for position, status in enumerate(STATUSES, 1)
    }
    status_predicates["count_order_not_done"] = (
        f"NOT {status_predicates[status_column(DONE)]}"
    )
    metrics = [
        report_period("month").alias("report_period"),
        *money_metrics(sum_amount("money"), F.sum("priced")),
        F.sum("orders").alias("count_order"),
        *(
            F.expr(f"sum(if({predicate}, orders, 0)) AS {name}")
            for name, predicate in status_predicates.items()
        ),
        *(F.max(name).alias(name) for name in max_columns),
    ]
    return aggregate_with_median(
        metric_inputs,
        ["customer_id", "month"],
        "days",
        "orders",
        MEDIAN_COLUMN,
        *metrics,
    )


def known_figures(warehouse: Warehouse) -> DataFrame:
    """Return monthly metrics for customers in the dimension. Undated orders are grouped under a null period."""
    metrics = aggregate_monthly_metrics(
        warehouse.sales(*METRIC_INPUT_COLUMNS), warehouse.skew
    )
    return warehouse.of_known_customers(metrics).select(*MONTHLY_METRICS.columns)


def top_categories(sales: DataFrame, group: list[str], keep_ties: bool) -> DataFrame:
    """Return the most ordered `product_type` per group, with its count in `category_orders`."""
    return most_frequent(sales, group, "product_type", "category_orders", keep_ties)


def top_craftsmen(sales: DataFrame, group: list[str], keep_ties: bool) -> DataFrame:
    """Return the `craftsman_id` with the most orders per group, with its count in `craftsman_orders`."""
    return most_frequent(sales, group, "craftsman_id", "craftsman_orders", keep_ties)


def favourites_without_ties(
    sales: DataFrame, group: list[str], skew: SkewProfile
) -> DataFrame:
    """Return the top category and top craftsman in one row per group, with ties broken.

    Small inputs use hash aggregation. Its hash maps grow with the table, so large inputs are shuffled once, by customer,
    into partitions of bounded size. Hot customers are pre-aggregated and contribute only their top values.
    """
    count_columns = {
        "product_type": "category_orders",
        "craftsman_id": "craftsman_orders",
    }
    if skew.harmless:
        return most_frequent_per_column(sales, group, **count_columns)
    weighted_sales = sales.select(
        *group,
        *count_columns,
        *(F.lit(1).cast("long").alias(name) for name in count_columns.values()),
    )
    if hot_keys := skew.hot(["customer_id"]):
        hot_favourites = most_frequent_per_column(
            sales.where(hot_keys.is_hot()), group, **count_columns
        )
        weighted_sales = weighted_sales.where(~hot_keys.is_hot()).unionByName(
            hot_favourites
        )
    return weighted_most_frequent_per_column(
        skew.deal(weighted_sales, "customer_id"), group, **count_columns
    )


def build_customer_report(
    warehouse: Warehouse,
    options: ReportShape = ReportShape(),
    stamps: Sequence[str] = DIMENSION_TIMESTAMP_COLUMNS,
) -> DataFrame:
    """Build the report rows without ids, using types wide enough for any amount.

    If `stamps` lists timestamp columns, `loaded_at` is their latest value across a row's orders. Metrics and
    favourites are aggregated separately before joining, which avoids a cross product of each customer's
    months, categories and craftsmen.
    """
    sales_timestamp_columns = [
        name for name in stamps if name != dimension_timestamp_column(CUSTOMERS)
    ]
    sales = warehouse.sales(
        *METRIC_INPUT_COLUMNS,
        "product_type",
        "craftsman_id",
        *sales_timestamp_columns,
        shared=True,
    )
    # Undated orders have a null month. Wrapping it in a struct makes the join key null-safe.
    null_safe_month = F.struct("month")
    timestamp_exprs = (
        {"loaded_at": F.greatest(*sales_timestamp_columns)} if stamps else {}
    )
    sales = sales.withColumns({**timestamp_exprs, "_month": null_safe_month})

    group = (
        ["customer_id", "_month"]
        if options.favourites_per == "month"
        else ["customer_id"]
    )
    metrics = aggregate_monthly_metrics(
        sales, warehouse.skew, list(timestamp_exprs)
    ).withColumn("_month", null_safe_month)
    # Sort-merge join: favourites are already sorted by customer, and customer rows are too wide to broadcast on an estimate.
    customers = warehouse.customers.hint("merge")
    if options.keep_ties:
        report = _with_tied_favourites(metrics, sales, customers, group, warehouse.skew)
    else:
        report = metrics.join(
            favourites_without_ties(sales, group, warehouse.skew).join(
                customers, "customer_id"
            ),
            group,
        )
    report = report.withColumnsRenamed(
        dict(zip(("product_type", "craftsman_id"), FAVOURITE_COLUMNS))
    )
    return report.select(
        *MART.version_columns,
        *(F.greatest(name, LOAD_TIMESTAMP).alias(name) for name in timestamp_exprs),
    )


def _with_tied_favourites(
    metrics: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    group: list[str],
    skew: SkewProfile,
) -> DataFrame:
    """Join metrics to customers, with one row per combination of top category and top craftsman.

    Each favourite scans the few columns it needs, which is cheaper than an extra shuffle of shared counts.
    """
    categories, craftsmen = (
        find_top(sales, group, keep_ties=True)
        for find_top in (top_categories, top_craftsmen)
    )
    if not (hot_keys := skew.hot(["customer_id"])):
        return metrics.join(
            categories.join(craftsmen, group).join(customers, "customer_id"), group
        )
    # A hot customer can have any number of tied craftsmen, so salt them before the join fans out.
    replicated_df = hot_keys.replicate(
        metrics.join(categories.join(customers, "customer_id"), group)
    )
    return replicated_df.join(hot_keys.salt(craftsmen, "craftsman_id"), [*group, SALT])


def with_existing_ids(
    report: DataFrame, existing_ids: DataFrame, options: ReportShape
) -> DataFrame:
    """Add the existing id for each report row's key, or null if the key is new.

    The report is partitioned by customer, and an equi-join on the full key would reshuffle its wide rows.
    Without ties a customer has only one row per month, so join on customer and match the month with a non-equi condition.
    """
    if options.keep_ties:
        return report.join(existing_ids, options.row_key, "left")
    existing_ids = existing_ids.withColumnsRenamed(
        {"customer_id": "_customer_id", "report_period": "_period"}
    )
    join_condition = F.expr(
        "customer_id = _customer_id AND report_period BETWEEN _period AND _period"
    )
    return report.join(existing_ids.hint("merge"), join_condition, "left").drop(
        "_customer_id", "_period"
    )


def constraint_violations(columns: Sequence[str]) -> Column:
    """Return the mart constraints a row violates as an array of (column_name, problem) structs, or null if none."""
    constraints = [
        (name, "null", f"{name} IS NULL")
        for name in columns
        if name not in MART_NULLABLE
    ]
    for name in MART_AMOUNTS:
        target_type = MART.types[name]
        constraints.append(
            (
                name,
                "overflow",
                f"abs({name}) >= {10 ** (target_type.precision - target_type.scale)}",
            )
        )
    violation_exprs = ", ".join(
        f"if({is_violated}, named_struct('column_name', '{name}', 'problem', '{problem}'), NULL)"
        for name, problem, is_violated in constraints
    )
    # Nearly all rows are valid, and checking that first is much cheaper than building the array.
    has_violation = " OR ".join(is_violated for _, _, is_violated in constraints)
    return F.expr(
        f"if({has_violation}, array_except(array({violation_exprs}), array(NULL)), NULL)"
    )


def cast_to_mart_types(report: DataFrame) -> DataFrame:
    """Cast amounts to the mart's narrower types. Invalid rows get `violations` and their original `amounts`."""
    return report.withColumn(
        "violations", constraint_violations(MART.version_columns)
    ).withColumns(
        {
            "amounts": F.when(F.isnotnull("violations"), F.struct(*MART_AMOUNTS)),
            **{name: F.col(name).try_cast(MART.types[name]) for name in MART_AMOUNTS},
        }
    )
