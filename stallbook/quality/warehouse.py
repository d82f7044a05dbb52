"""Warehouse data quality checks and reconciliation against the source export."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.joins import (
    null_safe_lookup_join,
    salted_lookup_join,
    auto_salted_lookup_join,
)
from stallbook.operators.skew import SkewProfile, row_position
from stallbook.plans.changes import DIMENSION_TIMESTAMP_COLUMNS
from stallbook.plans.export import SourceExport
from stallbook.plans.star import Warehouse, dimension_role, dimension_timestamp_column
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CUSTOMERS,
    DIMENSIONS,
    DONE,
    FACTS,
    STATUSES,
    WAREHOUSE_TABLES,
    Table,
)


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null natural keys in each warehouse table.

    A duplicate key fans out the facts joined to it; a key containing a null never matches.
    """
    tables = open_tables(spark, data_dir)

    def profile_keys(table: Table) -> DataFrame:
        key_counts = (
            tables.read(table).groupBy(*table.key).agg(F.count("*").alias("copies"))
        )
        return key_counts.withColumn("complete", is_complete_key(table.key)).selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies) FILTER (WHERE NOT complete), 0) AS null_key_rows",
            "count_if(complete) AS distinct_keys",
            "count_if(complete AND copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1) FILTER (WHERE complete), 0) AS surplus_rows",
            "coalesce(max(copies) FILTER (WHERE complete), 0) AS largest_group",
        )

    return reduce(DataFrame.union, map(profile_keys, WAREHOUSE_TABLES))


def check_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact and violation that would cause the report to drop or miscount the fact."""
    status = F.col("order_status")
    has_completion_date = F.isnotnull("order_completion_date")
    violation_conditions = {
        **{
            f"unknown_{dimension_role(dimension)}": F.isnull(
                dimension_timestamp_column(dimension)
            )
            for dimension in DIMENSIONS
        },
        "no_created_date": F.isnull("order_created_date"),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "done_without_date": (status == DONE) & ~has_completion_date,
        "date_without_done": has_completion_date & ~status.eqNullSafe(DONE),
        "completed_before_created": F.col("days") < 0,
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in violation_conditions.items())
    )
    facts = Warehouse.at(spark, data_dir).all_facts(
        *FACTS.columns, "days", *DIMENSION_TIMESTAMP_COLUMNS
    )
    invalid_facts = facts.where(reduce(or_, violation_conditions.values()))
    return invalid_facts.select(
        "order_id", F.explode(violations).alias("problem")
    ).where("problem IS NOT NULL")


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders per customer for both the source export and the warehouse.

    If the warehouse shows far more one-time buyers than the export, the load is merging distinct orders.
    """
    export = SourceExport.at(spark, data_dir)
    tables = open_tables(spark, data_dir)
    inputs_by_origin = {
        "source": (
            export.customers.select("customer_id").distinct(),
            export.orders,
            F.count_distinct("order_id"),
        ),
        "warehouse": (tables.read(CUSTOMERS), tables.read(FACTS), F.count("*")),
    }
    order_counts = [
        customers.join(
            orders.groupBy("customer_id").agg(count_expr.alias("orders")),
            "customer_id",
            "left",
        ).select(
            F.lit(origin).alias("origin"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )
        for origin, (customers, orders, count_expr) in inputs_by_origin.items()
    ]
    histogram = (
        reduce(DataFrame.union, order_counts)
        .groupBy("origin", "orders")
        .agg(F.count("*").alias("customers"))
    )
    return histogram.withColumn(
        "share",
        F.col("customers") / F.sum("customers").over(Window.partitionBy("origin")),
    )


def reconcile_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source order with the warehouse and classify it as `current`, `differs` or `missing`.

    Facts are aggregated to one row per key, and to one row per key and version, before being joined
    to the orders. This prevents join fan-out when a key is duplicated on both sides.
    """
    export = SourceExport.at(spark, data_dir)
    warehouse = Warehouse.at(spark, data_dir)
    join_key = FACTS.key
    version_columns = FACTS.version_columns
    source_orders = stash(
        export.resolve(warehouse.dimensions).selectExpr(
            "source_order_id AS order_id", *version_columns
        )
    )
    skew = SkewProfile(source_orders)
    candidate_facts = auto_salted_lookup_join(
        warehouse.facts,
        source_orders.select(*join_key).distinct(),
        join_key,
        "left_semi",
    )
    version_counts = stash(candidate_facts.groupBy(*version_columns).count())

    key_counts = version_counts.groupBy(*join_key).agg(F.sum("count").alias("facts"))
    key_matches = salted_lookup_join(
        source_orders.select("order_id", *join_key).distinct(),
        key_counts,
        join_key,
        skew,
        "order_id",
    )
    version_matches = null_safe_lookup_join(
        source_orders,
        version_counts,
        skew.hot(version_columns),
        row_position(),
        "left_semi",
    )
    match_results = (
        key_matches.selectExpr("order_id", "facts", "false AS agrees"),
        version_matches.selectExpr("order_id", "0", "true"),
        export.orders.selectExpr("order_id", "0", "false"),
    )
    match_status = (
        F.when(F.sum("facts") == 0, "missing")
        .when(F.bool_or("agrees"), "current")
        .otherwise("differs")
    )
    results_by_order = reduce(DataFrame.union, match_results).groupBy("order_id")
    return results_by_order.agg(
        F.sum("facts").alias("matched_facts"), match_status.alias("verdict")
    )
