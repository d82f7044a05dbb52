"""The source export: denormalized order rows and the customers they reference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.joins import (
    fanout_lookup_join,
    salted_lookup_join,
    auto_salted_lookup_join,
)
from stallbook.operators.ranking import deduplicate_by_rank
from stallbook.operators.skew import HotKeys, SkewProfile, row_position
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_IDS,
    SOURCE_ORDERS,
    Table,
)

# Uniquely identifies each source order row, including exact duplicates.
POSITION = "_position"

# Descriptions can be thousands of characters long, so lookups join on a hash of the product name and description.
_PRODUCT_DIGEST = "_product_digest"


def _compact_key_columns(dimension: Table) -> list[str]:
    return (
        [_PRODUCT_DIGEST, "product_price"]
        if dimension is PRODUCTS
        else list(dimension.key)
    )


def _with_product_digest(df: DataFrame) -> DataFrame:
    if "product_description" not in df.columns:
        return df
    # The length prefix makes the concatenation unambiguous. A null in either column yields a null hash.
    hash_input = F.expr(
        "concat(string(octet_length(product_name)), ':', product_name, product_description)"
    )
    return df.withColumn(_PRODUCT_DIGEST, F.unhex(F.sha2(hash_input, 256)))


def _null_key_reason() -> Column:
    """Return the name of the first natural key in an order row that contains a null, if any."""
    return F.when(~is_complete_key(CRAFTSMEN.key), "craftsman_key").when(
        ~is_complete_key(PRODUCTS.key), "product_key"
    )


class SourceExport:
    """The source orders and customers tables.

    Both can contain duplicate customer ids, so their join can be far larger than either input. Only
    `staged` builds the full join; the other methods first reduce each side to what they need.
    """

    def __init__(self, orders: DataFrame, customers: DataFrame):
        """Both tables must be read directly from files, since duplicate rows are distinguished by position."""
        self.orders = orders.withColumn(POSITION, row_position())
        self._order_skew = SkewProfile(_with_product_digest(orders))
        self.customers = customers
        self._customer_skew = SkewProfile(customers)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> SourceExport:
        tables = open_tables(spark, location)
        return cls(tables.read(SOURCE_ORDERS), tables.read(SOURCE_CUSTOMERS))

    def hot_keys(self, dimension: Table) -> HotKeys:
        """Return the dimension's natural keys that account for a large share of the source rows."""
        return (
            self._customer_skew if dimension is CUSTOMERS else self._order_skew
        ).hot(dimension.key)

    def staged(self) -> DataFrame:
        """Join each order row to every matching customer row, including duplicates."""
        hot_keys = self._customer_skew.hot(["customer_id"])
        customers = hot_keys.salt(self.customers, row_position())
        return fanout_lookup_join(
            self.orders, customers, hot_keys, self._order_skew, POSITION
        ).drop(POSITION)

    def staged_once(self, how: str = "inner") -> DataFrame:
        """Join orders to deduplicated customer rows, flagging matches with `has_customer`."""
        customers = self.customers.distinct().withColumn("has_customer", F.lit(True))
        return self._lookup(self.orders, customers, "customer_id", how).drop(POSITION)

    def staged_keys(self) -> DataFrame:
        """Join each order row to its customer's distinct natural keys (name and email)."""
        return self._lookup(
            self.orders, self._customer_keys().distinct(), "customer_id"
        )

    def orders_with(self, dimension: Table, keys: DataFrame) -> DataFrame:
        """Return the natural key and `order_id` of the staged rows matching `keys`, which must be distinct."""
        orders = self.orders
        customers = self._customer_keys()
        if dimension is CUSTOMERS:
            customers = self._lookup_customers(
                customers, keys, dimension.key, "left_semi"
            )
        else:
            orders = self._lookup(orders, keys, dimension.key, "left_semi")
            customers = customers.select("customer_id")
        return self._lookup(orders, customers.distinct(), "customer_id").select(
            *dimension.key, "order_id"
        )

    def mentions(self, dimension: Table) -> DataFrame:
        """Return the source rows for a dimension that have a match in the staging join."""
        if dimension is CUSTOMERS:
            order_customer_ids = self.orders.select("customer_id").distinct()
            return self._lookup_customers(
                self.customers, order_customer_ids, "customer_id", "left_semi"
            )
        return self._lookup(
            self.orders,
            self.customers.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )

    def versions(self, dimension: Table) -> DataFrame:
        """Return the distinct versions of a dimension's members in the export."""
        return self.mentions(dimension).select(*dimension.version_columns).distinct()

    def latest_versions(self, dimension: Table) -> DataFrame:
        """Return the version from the most recent order for each complete key.

        Ties go to the highest order id, then to the greatest attribute values in reverse column order.
        """
        recency_columns = ["order_created_date", "order_id"]
        if dimension is CUSTOMERS:
            latest_orders = deduplicate_by_rank(
                self.orders, ["customer_id"], recency_columns
            )
            source_df = self._lookup_customers(
                self.customers, latest_orders, "customer_id"
            )
        else:
            source_df = self.mentions(dimension)
        order_by = [*recency_columns, *reversed(dimension.attributes)]
        latest_df = deduplicate_by_rank(
            source_df.where(is_complete_key(dimension.key)), dimension.key, order_by
        )
        return latest_df.select(*dimension.version_columns)

    def resolve(
        self,
        dimensions: Mapping[Table, DataFrame],
        how: str = "inner",
        repeats: bool = False,
    ) -> DataFrame:
        """Return order dates and status with the three surrogate keys. Source ids are renamed per `SOURCE_IDS`.

        A natural key duplicated in a dimension yields one row per match. With `how="left"`, unresolved
        ids are null, and `explain_losses` can give the reason. With `repeats`, an order appears
        once per matching source customer row, as in `staged`.

        To keep rows narrow, descriptions are pruned at the scan and each join key is dropped after use.
        """
        orders = _with_product_digest(self.orders).withColumn(
            "key_gap", _null_key_reason()
        )
        for dimension in (CRAFTSMEN, PRODUCTS):
            orders = self._with_id(orders, dimensions[dimension], dimension, how)
        customers = self._customer_keys().withColumn(POSITION, row_position())
        customers = self._with_id(customers, dimensions[CUSTOMERS], CUSTOMERS, "inner")
        if repeats and how == "inner":
            hot_keys = self._customer_skew.hot(["customer_id"])
            customers = hot_keys.salt(customers, POSITION).drop(POSITION)
            orders = fanout_lookup_join(
                orders, customers, hot_keys, self._order_skew, POSITION
            )
        else:
            customers = customers.drop(POSITION)
            orders = self._lookup(
                orders,
                customers if repeats else customers.distinct(),
                "customer_id",
                how,
            )
        id_renames = {f"_{table.id}": table.id for table in dimensions}
        return orders.withColumnsRenamed(SOURCE_IDS).withColumnsRenamed(id_renames)

    def orders_waiting_for(self, keys: Mapping[Table, DataFrame]) -> DataFrame:
        """Return staged rows with three complete natural keys, at least one in its dimension's distinct `keys`."""
        flagged_keys = {
            table: df.withColumn(f"_{table.id}", F.lit(True))
            for table, df in keys.items()
        }
        customers = self._customer_keys().where(is_complete_key(CUSTOMERS.key))
        customers = self._lookup_customers(
            customers, flagged_keys[CUSTOMERS], CUSTOMERS.key, "left"
        ).distinct()
        matched_customer_ids = (
            customers.where("_customer_id")
            .selectExpr("customer_id", "true AS _may_wait")
            .distinct()
        )

        orders = self._lookup(
            self.orders.where(_null_key_reason().isNull()),
            stash(matched_customer_ids),
            "customer_id",
            "left",
        )
        for dimension in (PRODUCTS, CRAFTSMEN):
            orders = self._lookup(
                orders, flagged_keys[dimension], dimension.key, "left"
            )
        candidates = orders.where("_product_id OR _craftsman_id OR _may_wait")
        return self._lookup(candidates, customers, "customer_id").where(
            "_product_id OR _craftsman_id OR _customer_id"
        )

    def lost_orders(self) -> DataFrame:
        """Return the full order rows that no warehouse could resolve, with the first applicable `reason`."""
        return self.explain_losses(
            self.orders.withColumn("key_gap", _null_key_reason())
        ).where("reason IS NOT NULL")

    def explain_losses(self, orders: DataFrame) -> DataFrame:
        """Replace `key_gap` with a rejection `reason` that also covers the lookup of the source `customer_id`."""
        customer_validity = self.customers.groupBy("customer_id").agg(
            F.bool_or(is_complete_key(CUSTOMERS.key)).alias("_usable")
        )
        reason = (
            F.when(F.isnull("_usable"), "no_customer")
            .when(
                F.col("_usable") | (F.col("key_gap") == "craftsman_key"),
                F.col("key_gap"),
            )
            .otherwise("customer_key")
        )
        annotated_df = self._lookup(
            orders, customer_validity, "customer_id", "left"
        ).withColumn("reason", reason)
        return annotated_df.drop("_usable", "key_gap", POSITION)

    def _with_id(
        self, df: DataFrame, dimension_df: DataFrame, dimension: Table, how: str
    ) -> DataFrame:
        """Replace a dimension's source columns with its surrogate key `_<id>`, yielding one row per match."""
        source_df = self.customers if dimension is CUSTOMERS else self.orders
        skew = self._customer_skew if dimension is CUSTOMERS else self._order_skew
        join_key = _compact_key_columns(dimension)
        id_column = f"_{dimension.id}"
        ids = _with_product_digest(
            dimension_df.where(is_complete_key(dimension.key))
        ).select(*join_key, F.col(dimension.id).alias(id_column))
        if hot_keys := SkewProfile(ids).hot(join_key):
            # Filter out heavily duplicated dimension keys unless the export references them.
            ids = auto_salted_lookup_join(
                ids,
                _with_product_digest(source_df).select(*join_key).distinct(),
                join_key,
                "left_semi",
            )
        joined_df = fanout_lookup_join(
            df, hot_keys.salt(ids, id_column), hot_keys, skew, POSITION, how
        )
        return joined_df.drop(*join_key, *dimension.version_columns)

    def _customer_keys(self) -> DataFrame:
        return self.customers.select("customer_id", *CUSTOMERS.key)

    def _lookup(
        self,
        orders: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        return salted_lookup_join(
            orders, lookup_df, on, self._order_skew, POSITION, how
        )

    def _lookup_customers(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return salted_lookup_join(
            df, lookup_df, on, self._customer_skew, row_position(), how
        )
