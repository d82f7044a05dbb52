"""Detection and salting of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.sizing import is_auto_broadcastable, num_shuffle_partitions

SALT = "_salt"

# Fraction of a table sampled to detect hot keys.
SAMPLE = 0.01

# A key is hot if it fills this fraction of an average partition or of ROWS_PER_TASK, and is too frequent to be sampling noise.
HOT_KEY_LOAD_THRESHOLD = 0.5
LEAST_SIGHTINGS = 20

# Hot keys are inlined in the query plan. Any key beyond this limit has at most 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000

# One task can sort and aggregate this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def row_position() -> Column:
    """Return a row id to salt by when rows may be exact duplicates.

    Use it only on rows read directly from files: a retried task reads those in the same order,
    which is not guaranteed after a shuffle.
    """
    return F.monotonically_increasing_id()


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key. `pieces` maps each value's hash to its number of salt buckets.

    Hot keys affect only partitioning. Results never depend on which keys are classified as hot.
    """

    key: tuple[str, ...]
    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def salted_key(self) -> list[str]:
        """The key columns for joining the output of `salt` to the output of `replicate`."""
        return [*self.key, SALT] if self else list(self.key)

    def is_hot(self) -> Column:
        return F.expr(self._among(self.pieces))

    def salt(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign rows with hot keys to salt buckets by hashing another column, or all columns ("*").

        Unlike a random salt, this is deterministic when a lost task is recomputed.
        """
        return (
            rows.withColumn(SALT, F.pmod(F.hash(spread_by), self._pieces_of_row()))
            if self
            else rows
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt bucket."""
        return (
            rows.withColumn(
                SALT, F.explode(F.sequence(F.lit(0), self._pieces_of_row() - 1))
            )
            if self
            else rows
        )

    def condense(
        self, rows: DataFrame, **measures: Callable[[str], Column]
    ) -> DataFrame:
        """Pre-aggregate the `measures` for rows with hot keys, grouping by all other columns.

        Other keys have too few rows to benefit, so they skip the extra shuffle.
        """
        if not self:
            return rows
        grouped = rows.where(self.is_hot()).groupBy(
            *(name for name in rows.columns if name not in measures)
        )
        aggregated = grouped.agg(
            *(aggregate(name).alias(name) for name, aggregate in measures.items())
        )
        return rows.where(~self.is_hot()).unionByName(aggregated)

    def _among(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.key)}) IN ({', '.join(f'{key_hash}L' for key_hash in sorted(hashes))})"

    def _pieces_of_row(self) -> Column:
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.pieces.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = " ".join(
            f"WHEN {self._among(hashes)} THEN {num_buckets}"
            for num_buckets, hashes in sorted(hashes_by_bucket_count.items())
        )
        return F.when(self.is_hot(), F.expr(f"CASE {cases} ELSE 1 END")).otherwise(1)


class SkewProfile:
    """The hot keys of a table, detected lazily and cached per combination of key columns.

    The profile also applies to DataFrames derived from the table, which would be far more expensive to sample.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._measured: dict[tuple[str, ...], HotKeys] = {}
        self._lock = Lock()

    @cached_property
    def harmless(self) -> bool:
        """True if the whole table is small enough for one task, so skew can be ignored."""
        return is_auto_broadcastable(self._table)

    def hot(self, key: Sequence[str]) -> HotKeys:
        key = tuple(key)
        with self._lock:
            if key not in self._measured:
                self._measured[key] = (
                    HotKeys(key) if self.harmless else self._measure(key)
                )
        return self._measured[key]

    def deal(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition rows derived from the table so partition size stays bounded as it grows. No hot keys may remain.

        Adaptive query execution sizes partitions by compressed bytes, which are very low for narrow rows,
        and never exceeds the session's initial number of shuffle partitions.
        """
        return (
            rows.repartition(*key)
            if self.harmless
            else rows.repartition(self._tasks, *key)
        )

    @cached_property
    def _tasks(self) -> int:
        cores = self._table.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(self._table.count() / ROWS_PER_TASK))

    def _measure(self, key: tuple[str, ...]) -> HotKeys:
        counts = (
            self._table.select(F.xxhash64(*key).alias("hash"))
            .sample(SAMPLE, seed=0)
            .groupBy("hash")
            .count()
        )
        avg_partition_ratio = (
            F.col("count")
            * num_shuffle_partitions(counts)
            / counts.agg(F.sum("count")).scalar()
        )
        load = F.greatest(
            avg_partition_ratio, F.col("count") / (SAMPLE * ROWS_PER_TASK)
        )
        hot_key_counts = counts.withColumn("load", load).where(
            f"load >= {HOT_KEY_LOAD_THRESHOLD} AND count >= {LEAST_SIGHTINGS}"
        )
        top_keys = hot_key_counts.orderBy(F.desc("load")).limit(MAX_HOT_KEYS).collect()
        return HotKeys(key, {row.hash: _num_salt_buckets(row.load) for row in top_keys})


def _num_salt_buckets(load: float) -> int:
    """Return a bucket count above `load` to allow for hash collisions, rounded up to a power of two to limit CASE branches."""
    return 1 << math.ceil(math.log2(min(16 * load, 2 * load + 128)))
