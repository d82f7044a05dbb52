"""The star schema: order facts and their three dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import completion_days, month_start
from stallbook.operators.joins import repartitioned_lookup_join
from stallbook.operators.sizing import (
    broadcast_limit,
    try_broadcast,
    measure_total_bytes,
    measure_avg_row_bytes,
)
from stallbook.operators.skew import SkewProfile
from stallbook.sources.releases import Months, Release, open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    LOAD_TIMESTAMP,
    Table,
)

# A partial broadcast scans the facts twice, so it only pays off if at least this fraction of the dimension fits.
MIN_BROADCAST_FRACTION = 1 / 3

# Ids are hashed into this many buckets. A partial broadcast covers a whole number of them.
_ID_BUCKETS = 1024


def dimension_role(dimension: Table) -> str:
    """Return the dimension's entity name: craftsman, customer or product."""
    return dimension.id.removesuffix("_id")


def dimension_timestamp_column(dimension: Table) -> str:
    """Return the alias for a dimension's load timestamp when joined to the facts."""
    return f"{dimension_role(dimension)}_{LOAD_TIMESTAMP}"


class Warehouse:
    """Facts and dimensions. A fact counts as an order if its foreign keys match every dimension.

    Callers request fact columns, dimension columns, or the derived `month` and completion `days`.
    Only the requested columns determine whether a dimension is small enough to broadcast.
    """

    def __init__(
        self,
        facts: DataFrame,
        dimensions: Mapping[Table, DataFrame],
        skew: SkewProfile | None = None,
        shuffled: bool = False,
    ):
        self.facts = facts
        self.dimensions = dimensions
        self.skew = skew or SkewProfile(facts)
        self._shuffled = shuffled

    @classmethod
    def of(cls, release: Release, months: Months = None) -> Warehouse:
        """Read the warehouse from a release. With `months`, fact partitions for other months are pruned."""
        return cls(release.read(FACTS, months), release.read_all(DIMENSIONS))

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        dimensions: Iterable[Table] = DIMENSIONS,
    ) -> Warehouse:
        """Read the current warehouse at `location`, optionally with a subset of the dimensions."""
        release = open_tables(spark, location)
        return cls(release.read(FACTS), release.read_all(dimensions))

    @property
    def customers(self) -> DataFrame:
        return self.dimensions[CUSTOMERS]

    def with_facts(self, facts: DataFrame) -> Warehouse:
        """Return a warehouse with the same dimensions and the given subset of the facts."""
        return Warehouse(facts, self.dimensions, self.skew, self._shuffled)

    def where(self, condition: Column | str) -> Warehouse:
        return self.with_facts(self.facts.where(condition))

    def dated(self) -> Warehouse:
        """Filter out facts with a null created date, which belong to no month."""
        return self.where("order_created_date IS NOT NULL")

    def joined(self, lookup_df: DataFrame, on: str, how: str = "inner") -> Warehouse:
        """Join the facts on an id column to a materialized `lookup_df` that is unique on that column.

        The lookup table is broadcast if it is small enough. Otherwise the facts are shuffled, with hot keys salted.
        """
        broadcast_df = try_broadcast(lookup_df)
        return (
            self._shuffle_join(lookup_df, on, how)
            if broadcast_df is None
            else self.with_facts(self.facts.join(broadcast_df, on, how))
        )

    def orders(self, *columns: str, shared: bool = False) -> DataFrame:
        """Return one row per order with the requested columns.

        Set `shared` if the result feeds several aggregations. When the dimensions are broadcast,
        rescanning the facts each time is cheapest; shuffle joins run once and are materialized.
        """
        return self._described(self.dimensions, columns, shared)

    def sales(self, *columns: str, shared: bool = False) -> DataFrame:
        """Like `orders`, but without joining or validating against the customer dimension.

        Reports that group by customer aggregate these rows first and call `of_known_customers`
        afterwards. The largest dimension is then joined to a few rows per customer instead of every fact.
        """
        return self._described((CRAFTSMEN, PRODUCTS), columns, shared)

    def all_facts(self, *columns: str, shared: bool = False) -> DataFrame:
        """Like `orders`, but with left joins, so unmatched facts are kept with null dimension columns."""
        return self._joined_to_all(
            self._sides(self.dimensions, columns), "left"
        )._select(columns, shared)

    def of_known_customers(self, aggregated_df: DataFrame) -> DataFrame:
        """Keep the aggregated rows whose customer is in the dimension.

        The input must have only a few rows per customer (e.g. one per month), since a single task gets all of them.
        """
        return aggregated_df.join(self.customers.select(CUSTOMERS.id), CUSTOMERS.id)

    def _sides(
        self, dimensions: Iterable[Table], columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Map each join key to its dimension, pruned to that key and the requested columns, fewest columns first."""
        lookups = {}
        for dimension in dimensions:
            lookup_df = self.dimensions[dimension].withColumnRenamed(
                LOAD_TIMESTAMP, dimension_timestamp_column(dimension)
            )
            lookups[dimension.id] = lookup_df.select(
                *(
                    name
                    for name in lookup_df.columns
                    if name in (dimension.id, *columns)
                )
            )
        return dict(sorted(lookups.items(), key=lambda item: len(item[1].columns)))

    def _described(
        self, dimensions: Iterable[Table], columns: Sequence[str], shared: bool
    ) -> DataFrame:
        warehouse = self
        lookups = self._sides(dimensions, columns)
        for on in [
            on for on, lookup_df in lookups.items() if lookup_df.columns == [on]
        ]:
            warehouse = warehouse._known_to(lookups.pop(on), on)
        return warehouse._joined_to_all(lookups, "inner")._select(columns, shared)

    def _joined_to_all(self, lookups: Mapping[str, DataFrame], how: str) -> Warehouse:
        """Inner or left join all lookup tables, in the order that keeps the shuffled fact rows narrowest.

        Shuffle joins run first, in ascending order of row width, followed by broadcast joins.
        If enough of the first table can be broadcast, the facts with those ids skip its shuffle.
        """
        broadcasts = {on: try_broadcast(lookup_df) for on, lookup_df in lookups.items()}
        shuffle_keys = [on for on in lookups if broadcasts[on] is None]
        if len(shuffle_keys) > 1:
            shuffle_keys.sort(key=lambda on: measure_avg_row_bytes(lookups[on]))
        broadcast_predicates = {
            on: predicate
            for on in shuffle_keys[:1]
            if (predicate := _partial_broadcast_predicate(lookups[on], on)) is not None
        }
        warehouse = self
        for on in shuffle_keys:
            lookup_df = lookups[on]
            warehouse = (
                warehouse._shuffle_rest(lookup_df, on, how, broadcast_predicates[on])
                if on in broadcast_predicates
                else warehouse._shuffle_join(lookup_df, on, how)
            )
        for on, lookup_df in lookups.items():
            if on in broadcast_predicates:
                warehouse = warehouse._fill_in_part(
                    lookup_df, on, how, broadcast_predicates[on]
                )
            elif on not in shuffle_keys:
                warehouse = warehouse.with_facts(
                    warehouse.facts.join(broadcasts[on], on, how)
                )
        return warehouse

    def _shuffle_rest(
        self, lookup_df: DataFrame, on: str, how: str, in_broadcast: Column
    ) -> Warehouse:
        """Shuffle join the facts whose id is not `in_broadcast`. The others get nulls for `_fill_in_part` to fill."""
        joined = self.where(~in_broadcast)._shuffle_join(
            lookup_df.where(~in_broadcast), on, how
        )
        return joined.with_facts(
            joined.facts.unionByName(
                self.facts.where(in_broadcast), allowMissingColumns=True
            )
        )

    def _fill_in_part(
        self, lookup_df: DataFrame, on: str, how: str, in_broadcast: Column
    ) -> Warehouse:
        aliases = {name: f"_part_{name}" for name in lookup_df.columns}
        broadcast_df = F.broadcast(
            lookup_df.where(in_broadcast).withColumnsRenamed(aliases)
        )
        facts = self.facts.join(broadcast_df, F.col(on) == F.col(aliases[on]), "left")
        if how == "inner":
            facts = facts.where(~in_broadcast | F.isnotnull(aliases[on]))
        coalesced_columns = {
            name: F.coalesce(name, aliases[name])
            for name in lookup_df.columns
            if name != on
        }
        return self.with_facts(
            facts.withColumns(coalesced_columns).drop(*aliases.values())
        )

    def _known_to(self, ids: DataFrame, on: str) -> Warehouse:
        """Keep the facts whose foreign key is in `ids`.

        If `ids` is too large to broadcast, anti-join on the orphaned ids, which are usually few. Finding
        them shuffles the distinct values of one column instead of all the facts.
        """
        if (broadcast_ids := try_broadcast(ids)) is not None:
            return self.with_facts(self.facts.join(broadcast_ids, on, "left_semi"))
        if self._shuffled or broadcast_limit(ids) < 0:
            return self._shuffle_join(ids, on, "left_semi")
        orphaned_ids = self.facts.select(on).distinct().join(ids, on, "left_anti")
        return self.joined(stash(orphaned_ids.hint("rebalance")), on, "left_anti")

    def _shuffle_join(self, lookup_df: DataFrame, on: str, how: str) -> Warehouse:
        facts = repartitioned_lookup_join(
            self.facts, lookup_df, on, self.skew, FACTS.id, how
        )
        return Warehouse(facts, self.dimensions, self.skew, shuffled=True)

    def _select(self, columns: Sequence[str], shared: bool) -> DataFrame:
        derived = {
            "month": month_start("order_created_date"),
            "days": completion_days(),
        }
        df = self.facts.select(
            *(
                derived[name].alias(name) if name in derived else name
                for name in columns
            )
        )
        return stash(df) if shared and self._shuffled else df


def _partial_broadcast_predicate(lookup_df: DataFrame, on: str) -> Column | None:
    """Return a predicate selecting as many ids as fit the broadcast limit, or None if too few fit."""
    fraction = (
        broadcast_limit(lookup_df) / max(measure_total_bytes(lookup_df), 1)
        if broadcast_limit(lookup_df) > 0
        else 0
    )
    return (
        F.pmod(F.xxhash64(on), _ID_BUCKETS) < int(fraction * _ID_BUCKETS)
        if fraction >= MIN_BROADCAST_FRACTION
        else None
    )
