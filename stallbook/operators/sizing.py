"""DataFrame size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

# Maximum executor memory that the broadcast side of a join may use.
BROADCAST_BYTES = 128 << 20

# Conservative size of one value in a hash table, excluding any variable-length data it points to.
_SLOT_BYTES = 16
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)

# Approximate size of a small row group. A scan cannot split a row group.
_ROW_GROUP_BYTES = 8 << 20

# With less compressed input than this, a task's startup overhead exceeds its run time.
_MIN_TASK_BYTES = 256 << 10


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the compressed source files. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_aggregated(rows: DataFrame) -> bool:
    """Return whether the query plan contains an aggregation. Does not trigger a job."""
    return "Aggregate [" in rows._jdf.queryExecution().analyzed().treeString()


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Build an expression for an upper bound on each row's in-memory size."""
    variable_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    return sum(lengths, F.lit(_SLOT_BYTES * (len(rows.columns) + 1)).cast("long"))


def measure_total_bytes(rows: DataFrame) -> int:
    """Scan the rows and return an upper bound on their total in-memory size."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def measure_avg_row_bytes(rows: DataFrame) -> float:
    """Scan the rows and return the mean of `estimate_row_bytes`."""
    return rows.agg(F.avg(estimate_row_bytes(rows))).first()[0] or 0.0


def _auto_broadcast_bytes(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_limit(rows: DataFrame) -> int:
    """Return the broadcast size limit in measured bytes, or a negative value if the session disables broadcasts."""
    return BROADCAST_BYTES if _auto_broadcast_bytes(rows) >= 0 else -1


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`, so that Spark itself broadcasts them."""
    return estimated_bytes(rows) <= _auto_broadcast_bytes(rows)


def try_broadcast(
    rows: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame | None:
    """Return `rows` ready for a broadcast join, or None if their size exceeds `max_bytes`.

    Spark's own threshold is low because it relies on an estimate. Above it, the rows are scanned to measure
    their size, so they should be cheap to compute: a stored table, or materialized with `stash`.
    """
    if is_auto_broadcastable(rows):
        return rows
    limit = min(max_bytes, broadcast_limit(rows))
    return (
        F.broadcast(rows)
        if estimated_bytes(rows) <= limit and measure_total_bytes(rows) <= limit
        else None
    )


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a fixed partition count for stored rows, for cases where adaptive query execution must not choose it."""
    return min(
        num_shuffle_partitions(rows), 1 + estimated_bytes(rows) // _MIN_TASK_BYTES
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a table if its files are too few and small to use all cores. Useful before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * _ROW_GROUP_BYTES
        else rows
    )
