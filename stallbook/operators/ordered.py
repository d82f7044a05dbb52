"""Running aggregates over ordered groups of any size.

A window processes each group in one task, which is fine for ordinary groups. Hot groups are
range-partitioned evenly instead. Each range is scanned independently, and only per-range partial
aggregates are exchanged between partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.operators.skew import SkewProfile
from stallbook.sources.scratch import stash


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows in a group, or the following rows if `ahead` is set.

    It can be computed as partial aggregates, which `combine` merges. A missing partial aggregate is null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False

    def over(
        self, value: Column | str, group: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Reverse the sort order to look ahead, because an unbounded following frame takes quadratic time.
        window = Window.partitionBy(*group).orderBy(
            *map(F.desc if self.ahead else F.asc, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a running sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Build a running minimum over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum over the preceding rows. For a struct starting with the sort key, this is the previous row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Build a running minimum over the following rows. For a struct starting with the sort key, this is the next row."""
    return RunningAggregate(value, F.min, F.least, ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    skew: SkewProfile | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. If `group` is empty, all rows form one group.

    `order_by` must uniquely identify the rows within a group. `skew` may profile a source table
    of `rows` that is cheaper to sample.
    """
    skew = skew or SkewProfile(rows)
    if not group:
        return (
            _aggregate_over_windows(rows, group, order_by, aggregates)
            if skew.harmless
            else _aggregate_over_ranges(rows, group, order_by, aggregates)
        )
    hot_keys = skew.hot(group)
    if not hot_keys:
        return _aggregate_over_windows(rows, group, order_by, aggregates)
    non_skewed = _aggregate_over_windows(
        rows.where(~hot_keys.is_hot()), group, order_by, aggregates
    )
    return non_skewed.union(
        _aggregate_over_ranges(
            rows.where(hot_keys.is_hot()), group, order_by, aggregates
        )
    )


def _aggregate_over_windows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.combine(F.lit(None), agg.over(agg.value, group, order_by))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries come from a sample, so materialize the rows once to keep the boundaries stable.
    partitioned = stash(
        rows.repartitionByRange(*group, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn(
        "_group", F.struct(*group) if group else F.lit(0)
    )

    # Only the first and last groups of a range can span other ranges, so two rows per range are enough.
    boundary_groups = partitioned.groupBy("_range").agg(
        F.explode(F.array(F.min("_group"), F.max("_group"))).alias("_group")
    )
    carry_over = (
        partitioned.join(
            F.broadcast(boundary_groups), ["_range", "_group"], "left_semi"
        )
        .groupBy("_group", "_range")
        .agg(
            *(
                agg.aggregate(agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {
                f"_{name}": agg.over(f"_{name}", ["_group"], ["_range"])
                for name, agg in aggregates.items()
            }
        )
    )
    return partitioned.join(
        F.broadcast(carry_over), ["_range", "_group"], "left"
    ).select(
        *rows.columns,
        *(
            agg.combine(
                F.col(f"_{name}"), agg.over(agg.value, ["_range", *group], order_by)
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_consecutive_ids(
    rows: DataFrame, id_col: str, offset: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids in the given order, starting at `offset + 1`."""
    numbered = with_running_aggregates(
        rows, [], order_by, **{id_col: sum_before(F.lit(1))}
    )
    return numbered.withColumn(id_col, F.col(id_col) + (offset + 1))


def collapse_runs(
    events: DataFrame, key: Sequence[str], time: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values for each key, using null-safe equality.

    If several values share a time, the greatest is used. Besides `key` and `value_col`, each run has
    a 1-based `run_no`, a start time `since`, an end time `until`, and the following run's value as
    `next_value`. `until` and `next_value` are null for the last run.
    """
    skew = SkewProfile(events)
    state = F.struct(time, value_col)
    states = events.groupBy(*key, time).agg(F.max(value_col).alias(value_col))
    run_starts = (
        with_running_aggregates(states, key, [time], skew, previous=max_before(state))
        .where(
            F.isnull("previous")
            | ~F.col(value_col).eqNullSafe(F.col("previous")[value_col])
        )
        .drop("previous")
    )
    return with_running_aggregates(
        run_starts,
        key,
        [time],
        skew,
        earlier=sum_before(F.lit(1)),
        successor=min_after(state),
    ).select(
        *key,
        value_col,
        (F.col("earlier") + 1).alias("run_no"),
        F.col(time).alias("since"),
        F.col("successor")[time].alias("until"),
        F.col("successor")[value_col].alias("next_value"),
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    at: str,
    time: str,
    spread_by: str,
) -> DataFrame:
    """Add an `event` struct to each row, holding its key's latest event with `time` at or before `at`.

    `events` has one row per key and time; keys containing a null never match. Both sides are unioned
    into one timeline per key, which avoids joining each row to all earlier events. `spread_by`
    varies among rows with the same key and time, so that those can also be split across partitions.
    """
    payload_cols = [name for name in events.columns if name not in (*key, time)]
    timeline = rows.withColumns(
        {"_time": F.col(at), "_spread": F.xxhash64(spread_by)}
    ).unionByName(
        events.where(is_complete_key(key)).select(
            *key,
            F.col(time).alias("_time"),
            F.struct(time, *payload_cols).alias("_own"),
        ),
        allowMissingColumns=True,
    )
    # Events have a null `_spread`, so they sort before rows with the same time.
    forward_filled = with_running_aggregates(
        timeline, key, ["_time", "_spread"], event=max_before("_own")
    )
    return forward_filled.where("_own IS NULL").select(*rows.columns, "event")
