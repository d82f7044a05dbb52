"""Data quality checks to run on a source export before loading it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.functions.money import TOTAL_TYPE
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import auto_salted_lookup_join
from stallbook.operators.merge import find_conflicting_keys
from stallbook.plans.export import SourceExport
from stallbook.plans.star import dimension_role
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    DIMENSION_KEYS,
    DIMENSIONS,
    PRICE,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    TEXT,
    Table,
)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row, null and exact distinct counts, plus blank count and max length for text."""
    sources = open_tables(spark, data_dir).read_all([SOURCE_ORDERS, SOURCE_CUSTOMERS])
    columns = [(table, name) for table in sources for name in table.columns]
    # Scanning each column separately costs nothing extra in a columnar format, and all scans share one shuffle.
    column_dfs = [
        sources[table].selectExpr(
            f"{index} AS number", f"CAST({name} AS string) AS value"
        )
        for index, (table, name) in enumerate(columns)
    ]
    stats_df = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("sum(count) FILTER (WHERE trim(value) = '') AS blank_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    column_metadata = [
        {
            "number": index,
            "table_name": table.name,
            "column_name": name,
            "is_text": table.types[name] == TEXT,
        }
        for index, (table, name) in enumerate(columns)
    ]
    metadata_df = create_small_dataframe(
        spark,
        column_metadata,
        "number int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(stats_df, "number", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "if(is_text, coalesce(blank_count, 0), NULL) AS blank_count",
        "if(is_text, max_length, NULL) AS max_length",
    )


def check_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys with conflicting versions in the export, which a load would quarantine.

    `orders` counts the source orders with the key, and `target_rows` the matching dimension rows.
    """
    export = SourceExport.at(spark, data_dir)
    dimensions = open_tables(spark, data_dir).read_all(DIMENSIONS)
    checks = [
        partial(_conflicts, export, df, dimension)
        for dimension, df in dimensions.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *checks))


def _conflicts(export: SourceExport, stored: DataFrame, dimension: Table) -> DataFrame:
    """Summarize a dimension's conflicts. The few conflicting keys are found first so only their rows are joined and counted."""
    key = dimension.key
    conflicts = stash(find_conflicting_keys(export.versions(dimension), key))
    order_counts = (
        export.orders_with(dimension, conflicts)
        .groupBy(*key)
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    target_counts = (
        auto_salted_lookup_join(stored, conflicts, key, "left_semi")
        .groupBy(*key)
        .count()
    )
    name_column, detail_column, *price_columns = key
    return (
        conflicts.join(order_counts, list(key))
        .join(target_counts, list(key), "left")
        .select(
            F.lit(dimension_role(dimension)).alias("dimension"),
            F.col(name_column).alias("key_name"),
            F.col(detail_column).alias("key_detail"),
            (F.col(*price_columns) if price_columns else F.lit(None).cast(PRICE)).alias(
                "key_price"
            ),
            "versions",
            "orders",
            F.coalesce("count", F.lit(0)).alias("target_rows"),
        )
    )


def collapsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct source orders that would be deduplicated into one fact, and the revenue lost as a result.

    The fact key excludes the order id, so a customer's same-day purchases of the same product count once.
    """
    key = [*DIMENSION_KEYS, "order_created_date"]
    return (
        SourceExport.at(spark, data_dir)
        .staged_keys()
        .where(is_complete_key(key))
        .groupBy(*key)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_id").alias("first_order_id"),
        )
        .where("orders > 1")
        .withColumn(
            "lost_money",
            (F.col("product_price") * (F.col("orders") - 1)).cast(TOTAL_TYPE),
        )
    )
