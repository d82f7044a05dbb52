"""Small marketplace datasets for tests. All names, addresses and emails are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DATE,
    FACTS,
    LOAD_LOG,
    PRICE,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    LOAD_TIMESTAMP,
    STATUSES,
    TIMESTAMP,
    WAREHOUSE_TABLES,
    Table,
)

TABLES = (
    SOURCE_ORDERS,
    SOURCE_CUSTOMERS,
    *WAREHOUSE_TABLES,
    LOAD_LOG,
    STAGED_FACTS,
    STAGED_CUSTOMERS,
)
OLD_TIMESTAMP = "2023-01-01"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(table: Table, rows: list[dict], path: Path) -> None:
    """Write rows to Parquet using the table's schema. Dates, timestamps and prices may be given as strings."""
    parsers = {DATE: date.fromisoformat, TIMESTAMP: utc, PRICE: Decimal}
    columns = {
        name: [
            (
                parsers.get(dtype, str)(row[name])
                if isinstance(row[name], str)
                else row[name]
            )
            for row in rows
        ]
        for name, dtype in table.types.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, to_arrow_schema(table.schema)), path)


def person(role: str, name: str | None, **overrides) -> dict:
    values = {
        "name": name,
        "address": "1 Main St",
        "birthday": "1990-05-05",
        "email": f"{name}@example.org",
        **overrides,
    }
    return {f"{role}_{field}": value for field, value in values.items()}


def ware(
    name: str | None,
    price: str | None = "10",
    category: str | None = "toys",
    description="handmade",
) -> dict:
    return {
        "product_name": name,
        "product_description": description,
        "product_type": category,
        "product_price": price,
    }


def progress(
    created: date | str | None = "2024-01-10",
    completed=None,
    status: str | None = "created",
) -> dict:
    return {
        "order_created_date": created,
        "order_completion_date": completed,
        "order_status": status,
    }


class MarketBuilder:
    """Builder for all input tables. Rows are added one at a time, with defaults for unspecified fields."""

    def __init__(self):
        self.rows: dict[Table, list[dict]] = {table: [] for table in TABLES}

    def add(self, table: Table, **row) -> MarketBuilder:
        self.rows[table].append(row)
        return self

    def customer(
        self, number: int, name: str | None = "Ann", stamp=OLD_TIMESTAMP, **overrides
    ) -> MarketBuilder:
        return self.add(
            CUSTOMERS,
            customer_id=number,
            **person("customer", name, **overrides),
            load_dttm=stamp,
        )

    def craftsman(
        self, number: int, name: str | None = "Max", stamp=OLD_TIMESTAMP, **overrides
    ) -> MarketBuilder:
        return self.add(
            CRAFTSMEN,
            craftsman_id=number,
            **person("craftsman", name, **overrides),
            load_dttm=stamp,
        )

    def product(
        self, number: int, name: str | None = "Top", stamp=OLD_TIMESTAMP, **overrides
    ) -> MarketBuilder:
        return self.add(
            PRODUCTS, product_id=number, **ware(name, **overrides), load_dttm=stamp
        )

    def fact(
        self,
        customer: int = 1,
        product: int = 1,
        craftsman: int = 1,
        stamp=OLD_TIMESTAMP,
        **overrides,
    ) -> MarketBuilder:
        ids = {
            "customer_id": customer,
            "product_id": product,
            "craftsman_id": craftsman,
        }
        return self.add(
            FACTS,
            order_id=len(self.rows[FACTS]) + 1,
            **ids,
            **progress(**overrides),
            load_dttm=stamp,
        )

    def logged(self, load_date: str) -> MarketBuilder:
        return self.add(LOAD_LOG, id=len(self.rows[LOAD_LOG]) + 1, load_dttm=load_date)

    def source_customer(
        self, number: int, name: str | None = "Ann", **overrides
    ) -> MarketBuilder:
        return self.add(
            SOURCE_CUSTOMERS,
            customer_id=number,
            **person("customer", name, **overrides),
        )

    def source_order(
        self,
        number: int,
        customer: int | None = 1,
        craftsman=None,
        product=None,
        **overrides,
    ) -> MarketBuilder:
        ids = {
            "order_id": number,
            "customer_id": customer,
            "craftsman_id": 70,
            "product_id": 80,
        }
        attributes = (craftsman or person("craftsman", "Max")) | (
            product or ware("Top")
        )
        return self.add(SOURCE_ORDERS, **ids, **attributes, **progress(**overrides))

    def write(self, output_dir: Path) -> str:
        for table, rows in self.rows.items():
            write_rows(table, rows, output_dir / f"{table.name}.parquet")
        return str(output_dir)


def minimal_market() -> MarketBuilder:
    """Build a warehouse with customer 1, craftsman 1, product 1 and no facts."""
    return MarketBuilder().customer(1).craftsman(1).product(1)


class _DirtyDataGenerator(Random):
    """Samples from low-cardinality value sets to produce nulls, duplicates, ties and conflicts."""

    def sometimes(self, default, *alternatives, share: float = 0.08):
        return self.choice(alternatives) if self.random() < share else default

    def stamp(self) -> datetime:
        days = self.sometimes(-self.randrange(1, 600), 0, 0, 1, 20, 40, share=0.2)
        return utc("2024-12-24") + timedelta(
            days=days, microseconds=self.choice([0, 0, 1, 82_800_000_007])
        )

    def person(self, role: str, num_people: int) -> dict:
        index = self.randrange(num_people)
        name = [
            "Анна Белова",
            "Zoë Faß",
            "Zoë Faß",
            "O'Neil",
            "\U0001f9f6 Kim",
            "Ａnn",
        ][index % 6] + str(index)
        return person(
            role,
            self.sometimes(name, None, "", " "),
            email=self.sometimes(
                f"p{index}@example.org", None, "", f" P{index}@Example.org", share=0.12
            ),
            address=self.sometimes(f"{index} Main St", None, "", 'Flat "B"\nMill Lane'),
            birthday=self.sometimes(
                date(1950 + index, 3, 1), None, "1900-01-01", "2000-02-29", "2031-07-01"
            ),
        )

    def ware(self) -> dict:
        index = self.randrange(30)
        return ware(
            self.sometimes(f"Item {index // 2}", None),
            self.sometimes(
                f"{index * 5}.95",
                None,
                "0",
                "-25.00",
                "999999999.99",
                "9999999999999.99",
                share=0.2,
            ),
            self.sometimes(
                ["toys", "Toys", "wool", "ёлка"][index % 4], None, " toys", share=0.2
            ),
            self.sometimes("handmade", None, 'long, "quoted"\n' * 500),
        )

    def progress(self) -> dict:
        created = date(2023, 12, 31) + timedelta(days=self.randrange(19) * 20)
        completed = self.sometimes(
            created + timedelta(days=self.randrange(-2, 40)), None, share=0.3
        )
        status = self.sometimes(
            self.choice([*STATUSES, "done"]), None, "", "Done", "cancelled", share=0.15
        )
        return progress(self.sometimes(created, None), completed, status)

    def varied(self, row: dict, updates: dict, *columns: str) -> dict:
        return self.sometimes(
            row, row | {name: updates[name] for name in columns}, share=0.6
        )


def dirty_market(seed: int = 5) -> MarketBuilder:
    """Build a dirty dataset of a few hundred orders, skewed so one customer and one craftsman each have a third."""
    rng = _DirtyDataGenerator(seed)
    market = MarketBuilder()
    rows = market.rows
    state_columns = FACTS.attributes
    for row_id in range(1, 41):
        market.add(
            CUSTOMERS,
            customer_id=row_id,
            **rng.person("customer", 36),
            load_dttm=rng.stamp(),
        )
    for row_id in range(1, 15):
        market.add(
            CRAFTSMEN,
            craftsman_id=row_id,
            **rng.person("craftsman", 14),
            load_dttm=rng.stamp(),
        )
    for row_id in range(1, 31):
        market.add(PRODUCTS, product_id=row_id, **rng.ware(), load_dttm=rng.stamp())
    for load_date in ("2024-03-01", "2024-12-24", "2024-12-24", "2024-10-15"):
        market.logged(load_date)

    for row_id in range(1, 401):
        ids = {
            "customer_id": rng.sometimes(rng.randrange(3, 43), 7, share=1 / 3),
            "craftsman_id": rng.sometimes(rng.randrange(1, 16), 2, share=1 / 3),
            "product_id": rng.randrange(1, 32),
        }
        fact = ids | rng.progress()
        if row_id % 10 == 0:
            fact = rng.varied(rng.choice(rows[FACTS]), fact, *state_columns)
        if row_id <= 340:
            rows[FACTS].append(fact | {"order_id": row_id, LOAD_TIMESTAMP: rng.stamp()})
        for _ in range(rng.randrange(4) if row_id > 250 else 0):
            staged = rng.varied(fact, rng.progress(), *state_columns) | {
                LOAD_TIMESTAMP: rng.stamp()
            }
            rows[STAGED_FACTS] += rng.sometimes(
                [staged], [staged, rng.varied(staged, fact, *state_columns)], share=0.3
            )

    for row_id in (*range(1, 31), 7, 8, 9):
        market.add(SOURCE_CUSTOMERS, customer_id=row_id, **rng.person("customer", 45))
    rows[SOURCE_CUSTOMERS] += rng.sample(rows[SOURCE_CUSTOMERS], 4)
    craftsmen = [rng.person("craftsman", 18) for _ in range(16)]
    products = [rng.ware() for _ in range(30)]
    for row_id in range(1, 161):
        customer_id = rng.sometimes(rng.choice([None, *range(1, 33)]), 7, share=1 / 3)
        order = {
            "order_id": row_id,
            "customer_id": customer_id,
            "craftsman_id": 1,
            "product_id": None,
        }
        rows[SOURCE_ORDERS].append(
            order | rng.choice(craftsmen) | rng.choice(products) | rng.progress()
        )
    _reexport_facts(market, rng.sample(rows[FACTS], 40), rng)
    for order in rng.sample(rows[SOURCE_ORDERS], 40):
        duplicate = rng.sometimes(
            order, order | {"order_id": order["order_id"] + 5000}, share=0.4
        )
        rows[SOURCE_ORDERS].append(
            rng.varied(duplicate, rng.progress(), *state_columns)
        )

    for _ in range(150):
        customer = rng.sometimes(
            rng.person("customer", 45), rows[CUSTOMERS][6], share=1 / 3
        )
        address_update = {
            "customer_address": rng.choice([None, "Elm St", "Oak St"]),
            LOAD_TIMESTAMP: rng.stamp(),
        }
        rows[STAGED_CUSTOMERS].append(customer | address_update)
    return market


def _reexport_facts(
    market: MarketBuilder, facts: list[dict], rng: _DirtyDataGenerator
) -> None:
    """Add existing warehouse facts to the source export, some with an updated order state."""
    dimensions = {
        table: {row[table.id]: row for row in market.rows[table]}
        for table in (CUSTOMERS, CRAFTSMEN, PRODUCTS)
    }
    for fact in facts:
        customer, craftsman, product = (
            rows_by_id.get(fact[table.id]) for table, rows_by_id in dimensions.items()
        )
        if customer and craftsman and product:
            ids = {
                "order_id": fact["order_id"] + 1000,
                "customer_id": fact["customer_id"] + 1000,
            }
            market.rows[SOURCE_CUSTOMERS].append(customer | ids)
            order = rng.varied(fact, rng.progress(), *FACTS.attributes)
            market.rows[SOURCE_ORDERS].append(order | craftsman | product | ids)
