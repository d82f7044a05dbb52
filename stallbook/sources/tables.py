"""Schemas, natural keys and storage layouts for all stored tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)
DAYS = DecimalType(10, 1)

# Audit column recording when a warehouse row was last written.
LOAD_TIMESTAMP = "load_dttm"

# The action a job applied to a row. Merges store this column in addition to the declared schema.
ACTION = "action"
INSERTED, UPDATED, UNCHANGED, KEPT = ACTIONS = (
    "inserted",
    "updated",
    "unchanged",
    "kept",
)

# Order statuses, in lifecycle order.
CREATED, IN_PROGRESS, DELIVERY, DONE = STATUSES = (
    "created",
    "in progress",
    "delivery",
    "done",
)
OPEN_STATUSES = (CREATED, IN_PROGRESS, DELIVERY)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `id` is the surrogate key, `key` the natural key, and `foreign_ids` the foreign keys.
    If `monthly_by` names a date, timestamp or period column, the table is partitioned by month, so
    jobs can read and rewrite individual partitions. If `restated_by` names key columns, jobs replace all
    rows for a key by appending new rows that supersede the old ones (merge-on-read).
    """

    name: str
    types: dict[str, DataType]
    id: str | None = None
    key: tuple[str, ...] = ()
    foreign_ids: tuple[str, ...] = ()
    monthly_by: str | None = None
    restated_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def id_columns(self) -> list[str]:
        """The surrogate and foreign key columns whose values new ids must not collide with."""
        return [self.id, *self.foreign_ids] if self.id else []

    @property
    def attributes(self) -> list[str]:
        """The non-key columns that a merge may update, excluding the load timestamp."""
        return [
            name
            for name in self.types
            if name not in (self.id, LOAD_TIMESTAMP, *self.key)
        ]

    @property
    def version_columns(self) -> list[str]:
        """The columns provided by the source: the natural key and attributes."""
        return [name for name in self.types if name not in (self.id, LOAD_TIMESTAMP)]

    @property
    def incoming(self) -> Table:
        """The side table for source rows merged into this table by the latest load."""
        return Table(
            f"{self.name}_incoming",
            {name: dtype for name, dtype in self.types.items() if name != self.id},
        )

    @property
    def quarantine(self) -> Table:
        """The side table for source rows that could not be merged, tagged with their run's `release` number."""
        return Table(
            f"{self.name}_quarantine",
            {**self.incoming.types, "reason": TEXT, "release": BIGINT},
        )

    @property
    def settled(self) -> Table:
        """The side table for row versions selected by quarantine replays."""
        return Table(
            f"{self.name}_settled",
            {**self.incoming.types, "cause": TEXT, "release": BIGINT},
        )

    @property
    def set_aside(self) -> Table:
        """The dead-letter table for streaming rows that could not be processed."""
        return Table(f"{self.name}_set_aside", {**self.types, "reason": TEXT})


def _person_column_types(role: str) -> dict[str, DataType]:
    return {
        f"{role}_name": TEXT,
        f"{role}_address": TEXT,
        f"{role}_birthday": DATE,
        f"{role}_email": TEXT,
    }


_CRAFTSMAN = _person_column_types("craftsman")
_CUSTOMER = _person_column_types("customer")
_PRODUCT = {
    "product_name": TEXT,
    "product_description": TEXT,
    "product_type": TEXT,
    "product_price": PRICE,
}
_ORDER_STATE = {
    "order_created_date": DATE,
    "order_completion_date": DATE,
    "order_status": TEXT,
}
_FACT_FOREIGN_KEYS = {
    "product_id": BIGINT,
    "craftsman_id": BIGINT,
    "customer_id": BIGINT,
}

# --- Source export. Its ids are unrelated to the warehouse's surrogate keys.

SOURCE_ORDERS = Table(
    "craft_products_orders",
    {
        "order_id": BIGINT,
        **_ORDER_STATE,
        "craftsman_id": BIGINT,
        **_CRAFTSMAN,
        "product_id": BIGINT,
        **_PRODUCT,
        "customer_id": BIGINT,
    },
)
SOURCE_CUSTOMERS = Table("source_customers", {"customer_id": BIGINT, **_CUSTOMER})

# Aliases for source id columns when they appear alongside warehouse ids.
SOURCE_IDS = {
    name: f"source_{name}"
    for name in ("order_id", "craftsman_id", "product_id", "customer_id")
}

# --- Staging tables and queues.

STAGED_ORDERS = Table("staged_orders", {**SOURCE_ORDERS.types, **_CUSTOMER})
RESOLVED_ORDERS = Table(
    "resolved_orders", {"source_order_id": BIGINT, **_FACT_FOREIGN_KEYS, **_ORDER_STATE}
)
LOST_ORDERS = Table("lost_orders", {**SOURCE_ORDERS.types, "reason": TEXT})
UNLOADED_ORDERS = Table(
    "unloaded_orders",
    {**dict.fromkeys(SOURCE_IDS.values(), BIGINT), **_ORDER_STATE, "reason": TEXT},
)
STAGED_FACTS = Table(
    "staged_facts", {**_FACT_FOREIGN_KEYS, **_ORDER_STATE, LOAD_TIMESTAMP: TIMESTAMP}
)
STAGED_CUSTOMERS = Table("staged_customers", {**_CUSTOMER, LOAD_TIMESTAMP: TIMESTAMP})

# --- Warehouse dimensions and facts.

CRAFTSMEN = Table(
    "d_craftsman",
    {"craftsman_id": BIGINT, **_CRAFTSMAN, LOAD_TIMESTAMP: TIMESTAMP},
    id="craftsman_id",
    key=("craftsman_name", "craftsman_email"),
)
CUSTOMERS = Table(
    "d_customer",
    {"customer_id": BIGINT, **_CUSTOMER, LOAD_TIMESTAMP: TIMESTAMP},
    id="customer_id",
    key=("customer_name", "customer_email"),
)
PRODUCTS = Table(
    "d_product",
    {"product_id": BIGINT, **_PRODUCT, LOAD_TIMESTAMP: TIMESTAMP},
    id="product_id",
    key=("product_name", "product_description", "product_price"),
)
FACTS = Table(
    "f_order",
    {
        "order_id": BIGINT,
        **_FACT_FOREIGN_KEYS,
        **_ORDER_STATE,
        LOAD_TIMESTAMP: TIMESTAMP,
    },
    id="order_id",
    key=(*_FACT_FOREIGN_KEYS, "order_created_date"),
    foreign_ids=tuple(_FACT_FOREIGN_KEYS),
    monthly_by="order_created_date",
)
DIMENSIONS = (CRAFTSMEN, CUSTOMERS, PRODUCTS)
WAREHOUSE_TABLES = (*DIMENSIONS, FACTS)
DIMENSION_KEYS = tuple(name for dimension in DIMENSIONS for name in dimension.key)

# Adds the source order id to the key to distinguish otherwise identical same-day orders. It is null in legacy rows.
FACTS_BY_ORDER = replace(
    FACTS,
    types={**FACTS.types, "source_order_id": BIGINT},
    key=(*FACTS.key, "source_order_id"),
)

# Source orders waiting on a dimension row whose versions are quarantined.
HELD_ORDERS = Table(
    "held_orders",
    {
        "source_order_id": BIGINT,
        **{name: STAGED_ORDERS.types[name] for name in DIMENSION_KEYS},
        **_ORDER_STATE,
        LOAD_TIMESTAMP: TIMESTAMP,
    },
)

# --- Customer report data mart.

STATUS_COUNTS = {
    "count_order_created": BIGINT,
    "count_order_in_progress": BIGINT,
    "count_order_delivery": BIGINT,
    "count_order_done": BIGINT,
    "count_order_not_done": BIGINT,
}

# A refresh replaces all months for a customer, so month partitions could never be pruned. The mart
# stays clustered by customer, as computed, which avoids a shuffle and compresses better.
MART = Table(
    "customer_report_datamart",
    {
        "id": BIGINT,
        "customer_id": BIGINT,
        **_CUSTOMER,
        "customer_money": DecimalType(15, 2),
        "platform_money": BIGINT,
        "count_order": BIGINT,
        "avg_price_order": DecimalType(10, 2),
        "median_time_order_completed": DAYS,
        "top_product_category": TEXT,
        "top_craftsman_id": BIGINT,
        **STATUS_COUNTS,
        "report_period": TEXT,
    },
    id="id",
    key=("customer_id", "report_period"),
    restated_by=("customer_id",),
)
MART_NULLABLE = ("median_time_order_completed",)

# Wider types for the amounts that can overflow their mart columns.
MART_AMOUNTS = {"customer_money": TOTAL, "avg_price_order": PRICE}

# Report rows that violate a mart constraint. Overflowing amounts are null; `amounts` holds their full values.
MART_REJECTS = Table(
    "customer_report_rejects",
    {
        **{name: MART.types[name] for name in MART.version_columns},
        "amounts": StructType(
            [StructField(name, dtype) for name, dtype in MART_AMOUNTS.items()]
        ),
        "violations": ArrayType(
            StructType([StructField("column_name", TEXT), StructField("problem", TEXT)])
        ),
    },
    restated_by=MART.restated_by,
)

# Customers whose rows were replaced by the latest incremental refresh.
AFFECTED_CUSTOMERS = Table(
    "affected_customers",
    {"customer_id": BIGINT, "changed_orders": BIGINT, "loaded_at": TIMESTAMP},
)

# Report metrics excluding the top product category and top craftsman, which depend on other months.
MONTHLY_METRICS = Table(
    "customer_monthly_figures",
    {
        "customer_id": BIGINT,
        "report_period": TEXT,
        "customer_money": TOTAL,
        "platform_money": BIGINT,
        "count_order": BIGINT,
        "avg_price_order": PRICE,
        "median_time_order_completed": DAYS,
        **STATUS_COUNTS,
    },
    monthly_by="report_period",
)

TABLES_WITH_IDS = (*WAREHOUSE_TABLES, MART)

# One row per mart refresh. The latest date is the high-water mark.
LOAD_LOG = Table("load_dates", {"id": BIGINT, LOAD_TIMESTAMP: DATE})
