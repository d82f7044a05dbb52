"""Surrogate id generation without a shuffle or a counter shared between tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_BLOCK_SIZE = 1 << 22
MAX_TASKS = 1 << 22
NUM_ID_STRIPES = 8

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def last_id_in_cycle(max_id: int) -> int:
    """Return the last id of the allocation cycle containing `max_id`. A cycle has one block per stripe."""
    return (
        -(-max_id // (NUM_ID_STRIPES * ID_BLOCK_SIZE)) * NUM_ID_STRIPES * ID_BLOCK_SIZE
    )


def generate_surrogate_id(
    offset: int, stripe: int = 0, block: int = ID_BLOCK_SIZE
) -> Column:
    """Generate an id greater than `offset` that is unique within the query.

    Ids are allocated in blocks, assigned round-robin to stripes. Queries on different stripes therefore
    never collide, provided each `offset` comes from `last_id_in_cycle`. Within a stripe, task `t` owns
    every `MAX_TASKS`-th block, starting at block `t`. Ids left over in a task's block remain unused.

    A retried task may number its rows in a different order, so use this only in the stage that writes
    them: Spark commits the output of exactly one attempt.
    """
    row_index = f"(monotonically_increasing_id() % {1 << _ROW_BITS})"
    first_id = offset + 1 + stripe * block
    cycle_index = f"({row_index} div {block} * {MAX_TASKS} + spark_partition_id())"
    return F.expr(
        f"{first_id}L + {cycle_index} * {NUM_ID_STRIPES * block} + {row_index} % {block}"
    )
