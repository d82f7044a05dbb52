"""Reports that reconstruct history not explicitly stored in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import digest, is_complete_key
from stallbook.operators.joins import salted_lookup_join
from stallbook.operators.ordered import (
    as_of_join,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from stallbook.operators.skew import SkewProfile
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    LOAD_TIMESTAMP,
)


def product_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each listing, with order statistics for each price.

    Each new price creates a new product row. Rows with the same name and description are ordered
    by product ID, and the lowest ID becomes the listing ID.
    """
    tables = open_tables(spark, data_dir)
    products = (
        tables.read(PRODUCTS)
        .where(is_complete_key(PRODUCTS.key))
        .select(
            "product_id",
            "product_price",
            digest(["product_name", "product_description"]).alias("listing"),
        )
    )
    versions = with_running_aggregates(
        products,
        ["listing"],
        ["product_id"],
        first_id=min_before("product_id"),
        earlier=sum_before(F.lit(1)),
        previous=max_before(F.struct("product_id", "product_price")),
    )
    order_stats = (
        tables.read(FACTS)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_created_date").alias("first_order_date"),
            F.max("order_created_date").alias("last_order_date"),
        )
    )
    return versions.join(order_stats, "product_id", "left").select(
        "product_id",
        F.coalesce("first_id", "product_id").alias("listing_id"),
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "product_price",
        (F.col("product_price") - F.col("previous.product_price")).alias(
            "price_change"
        ),
        F.coalesce("orders", F.lit(0)).alias("count_order"),
        "first_order_date",
        "last_order_date",
    )


def staged_orders_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order with the customer's address as of the time the order was first staged.

    Uses the latest address staged at or before that time. If there is none, the address falls back
    to the customer dimension and `address_dttm` is null.
    """
    tables = open_tables(spark, data_dir)
    staged_facts = tables.read(STAGED_FACTS).where(is_complete_key(FACTS.key))
    customers = tables.read(CUSTOMERS).select(
        "customer_id", *CUSTOMERS.key, "customer_address"
    )
    orders = (
        staged_facts.groupBy(*FACTS.key)
        .agg(F.min(LOAD_TIMESTAMP).alias("first_seen"))
        .withColumn("order", F.xxhash64(*FACTS.key))
    )
    orders = stash(
        salted_lookup_join(
            orders,
            customers,
            "customer_id",
            SkewProfile(staged_facts),
            spread_by="order",
        )
    )
    address_history = (
        tables.read(STAGED_CUSTOMERS)
        .groupBy(*CUSTOMERS.key, LOAD_TIMESTAMP)
        .agg(F.max("customer_address").alias("address"))
    )
    return as_of_join(
        orders,
        address_history,
        CUSTOMERS.key,
        at="first_seen",
        time=LOAD_TIMESTAMP,
        spread_by="order",
    ).selectExpr(
        *FACTS.key,
        "first_seen",
        "if(event IS NULL, customer_address, event.address) AS customer_address",
        f"event.{LOAD_TIMESTAMP} AS address_dttm",
    )
