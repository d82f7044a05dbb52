"""Detect anomalous customer months for review before the report is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import sum_amount
from stallbook.plans.report import count_status, status_column
from stallbook.plans.star import Warehouse
from stallbook.sources.scratch import stash
from stallbook.sources.tables import STATUSES

# Baseline variation allowed even for accounts large enough to make sampling noise negligible:
# 25% of the order count, 5 percentage points of a status share, and 0.25 in log spend.
ORDER_LEEWAY = 0.25
STATUS_LEEWAY = 0.05
SPEND_LEEWAY = 0.25

# Weight of the pooled variance prior, in months of a customer's own history.
PRIOR_MONTHS = 2

# Maps each status to its count column. Unknown and null statuses are grouped as "other".
_STATUS_COLUMNS = {status: status_column(status) for status in (*STATUSES, "other")}


def unusual_customer_months(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Return customer months whose absolute z-score for spend, order count or status mix reaches `threshold`.

    Order count and spend are compared with the customer's other months, and spend is also scaled by
    their variance. Each status share is compared with that of all orders in the same month, and
    `odd_status` is the most overrepresented status. All scores adjust for marketplace-wide monthly
    effects, so neither the December peak nor the latest month's open orders are flagged.

    Positive scores mean higher than expected. `reasons` lists the scores that reach the threshold, plus
    `nothing paid` for a month with zero or negative spend, which has no spend score.
    """
    warehouse = Warehouse.at(spark, data_dir).dated()
    is_other = ~F.coalesce(F.col("order_status").isin(*STATUSES), F.lit(False))
    monthly_metrics = (
        warehouse.sales("customer_id", "month", "order_status", "product_price")
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("count_order"),
            *map(count_status, STATUSES),
            F.count_if(is_other).alias(_STATUS_COLUMNS["other"]),
            sum_amount("product_price").alias("customer_money"),
        )
        .withColumn("log_spend", F.log(F.col("customer_money").cast("double")))
    )
    customer_months = stash(warehouse.of_known_customers(monthly_metrics))
    market_stats = customer_months.groupBy("month").agg(
        F.sum("count_order").alias("market_orders"),
        F.exp(F.avg(F.log("count_order"))).alias("usual_orders"),
        *(
            (F.sum(name) / F.sum("count_order")).alias(f"{name}_share")
            for name in _STATUS_COLUMNS.values()
        ),
        F.avg("log_spend").alias("usual_spend"),
        F.var_pop("log_spend").alias("market_variance"),
    )
    # The market statistics have one row per calendar month, so they are safe to broadcast.
    customer_months = customer_months.join(
        F.broadcast(stash(market_stats)), "month"
    ).withColumn("above", F.expr("log_spend - usual_spend"))

    top_status = F.greatest(
        *(
            F.struct(_status_score(name), F.lit(status))
            for status, name in _STATUS_COLUMNS.items()
        )
    )
    scores = {
        "spend": _spend_score(_variance_per_order(customer_months)),
        "orders": _order_score(),
        "status": top_status["col1"],
    }
    reasons = [F.when(F.abs(f"{name}_score") >= threshold, name) for name in scores]
    return (
        customer_months.select(
            "customer_id",
            report_period("month").alias("report_period"),
            "customer_money",
            "count_order",
            "count_order_done",
            *(
                F.round(score, 2).alias(f"{name}_score")
                for name, score in scores.items()
            ),
            top_status["col2"].alias("odd_status"),
        )
        .withColumn(
            "reasons",
            F.concat_ws(
                ", ", *reasons, F.when(F.col("customer_money") <= 0, "nothing paid")
            ),
        )
        .where("reasons <> ''")
    )


def _leave_one_out_sum(value: Column) -> Column:
    """Sum over the customer's other months, so that an outlier does not bias its own baseline."""
    return F.sum(value).over(Window.partitionBy("customer_id")) - value


def _variance_per_order(customer_months: DataFrame) -> float:
    """Estimate the log-spend variance at one order per month. It is assumed to scale as 1/n for n orders."""
    by_customer = customer_months.where("above IS NOT NULL").groupBy("customer_id")
    customer_stats = by_customer.agg(
        (F.var_pop("above") * F.count("*")).alias("squares"),
        ((F.count("*") - 1) / F.avg("count_order")).alias("weight"),
    )
    return (
        customer_stats.agg(F.try_divide(F.sum("squares"), F.sum("weight"))).first()[0]
        or 0.0
    )


def _spend_score(variance_per_order: float) -> Column:
    """Return the spend z-score, falling back to the market baseline for customers with no other months."""
    residual = F.col("above")
    has_spend = F.isnotnull("above").cast("int")
    num_other_months = F.nullif(_leave_one_out_sum(has_spend), F.lit(0))
    baseline = _leave_one_out_sum(residual) / num_other_months
    sum_squares = F.greatest(
        _leave_one_out_sum(residual * residual)
        - num_other_months * baseline * baseline,
        F.lit(0.0),
    )
    prior_variance = (
        variance_per_order
        * num_other_months
        / F.nullif(_leave_one_out_sum(F.col("count_order") * has_spend), F.lit(0))
    )
    variance = (
        (sum_squares + PRIOR_MONTHS * prior_variance)
        / (num_other_months - 1 + PRIOR_MONTHS)
        * (1 + 1 / num_other_months)
    )
    stddev = F.sqrt(F.coalesce(variance, "market_variance") + SPEND_LEEWAY**2)
    return (residual - F.coalesce(baseline, F.lit(0.0))) / stddev


def _order_score() -> Column:
    orders = F.col("count_order")
    market_orders = F.col("market_orders")
    expected = (
        market_orders
        * (_leave_one_out_sum(orders) + F.col("usual_orders"))
        / (_leave_one_out_sum(market_orders) + market_orders)
    )
    return (orders - expected) / F.hypot(F.sqrt(expected), ORDER_LEEWAY * expected)


def _status_score(count_column: str) -> Column:
    # Add 1 to the binomial variance so that a single open order is never flagged.
    orders = F.col("count_order")
    share = F.col(f"{count_column}_share")
    stddev = F.hypot(F.sqrt(orders * share * (1 - share) + 1), STATUS_LEEWAY * orders)
    return (F.col(count_column) - orders * share) / stddev
