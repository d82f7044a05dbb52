"""Shard documents with best-fit-decreasing bin packing, keeping each group in one shard.

There can be as many groups as documents, so packing runs in two stages. First, groups are split into
bounded partitions (the `lane` column) and packed into bundles in parallel. The bundles, a few thousand
for each doubling of the group count plus at most about two per shard, are then packed into shards,
again in partitions if there are many.

Bundle sizes form geometric tiers: half of the groups go into large bundles, a quarter into bundles of
half that size, and so on down to single groups. This ensures there are small bundles to fill up a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.bins import pack_bins
from stallbook.llm.corpus import (
    broadcast_if_small,
    doc_id,
    adaptive_lookup,
    deterministic_uniform,
    sanitized_text,
)
from stallbook.llm.tasks import ship_package_to_workers
from stallbook.operators.joins import lookup_join, salted_lookup_join
from stallbook.operators.ordered import sum_before, with_running_aggregates
from stallbook.operators.sizing import num_shuffle_partitions
from stallbook.operators.skew import SkewProfile
from stallbook.sources.scratch import stash

# Bytes that each row takes up in addition to its text.
ROW_OVERHEAD_BYTES = 8

# Maximum groups packed per task, and the minimum that justifies a separate task.
LANE_GROUPS, LEAST_LANE_GROUPS = 250_000, 256

# Maximum bundles per task when packing fixed-capacity shards. Each partition may leave one shard underfilled.
LANE_BUNDLES = 250_000

# Each tier has between this many bundles and twice as many, unless the bundles would exceed the shard capacity.
TIER_BUNDLES = 1024


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the row overhead."""
    return F.octet_length(sanitized_text()).cast("long") + ROW_OVERHEAD_BYTES


def shard_by_capacity(
    docs: DataFrame,
    capacity: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign the rows of `docs` to as few shards of size `capacity` as best-fit decreasing can achieve.

    Adds `shard` (zero-based) and `slot` (the row's position in the shard, contiguous from 0), replacing
    existing columns with those names. Rows with the same `group`, which defaults to the text, get
    consecutive slots in one shard, ordered by id. `size` defaults to `stored_size`.

    A group that exceeds the capacity, such as one very long text, gets its own shard. Null texts are
    treated as empty, null is a valid group key, and a null size counts as 0. Ties in size are broken
    by group digest, so reruns are deterministic. Duplicate rows and rows with a null id each get a
    slot. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    return _assign_shards(
        docs,
        group,
        size,
        lambda total_size: capacity,
        partial(_pack_by_capacity, capacity),
    )


def shard_evenly(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Like `shard_by_capacity`, but use roughly the smallest capacity that fits all rows into `shards` shards.

    Shard sizes are nearly equal. A group larger than the average shard gets its own shard, and the
    remaining rows are balanced across the others. With few groups, some shards may be empty.
    """
    if shards < 1:
        raise ValueError("At least one shard is needed.")
    return _assign_shards(
        docs,
        group,
        size,
        lambda total_size: math.ceil(total_size / shards),
        partial(_pack_by_shard_count, shards),
    )


def _pack_by_capacity(capacity: int, bundles: DataFrame) -> DataFrame:
    """Pack each partition separately, since there can be as many shards as groups, then number the shards globally."""
    bundles = stash(bundles)
    num_partitions = max(1, math.ceil(bundles.count() / LANE_BUNDLES))
    assignments = _pack_bundles(
        bundles, num_partitions, partial(pack_bins, capacity=capacity)
    )
    shard_counts = stash(
        assignments.groupBy("lane").agg((F.max("shard") + 1).alias("shards"))
    )
    shard_offsets = stash(
        with_running_aggregates(
            shard_counts, [], ["lane"], earlier=sum_before("shards")
        )
    )
    assignments = adaptive_lookup(
        assignments, shard_offsets, "lane", SkewProfile(assignments), "bundle"
    )
    return stash(
        assignments.selectExpr("bundle", "int(earlier + shard) AS shard", "first_slot")
    )


def _pack_by_shard_count(shards: int, bundles: DataFrame) -> DataFrame:
    """Balance the bundles across shards in a single partition, since the shard count bounds the bundle count."""
    return _pack_bundles(bundles, 1, partial(_pack_with_capacity_search, shards=shards))


def _pack_with_capacity_search(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Pack `sizes`, starting at the lower bound on capacity and doubling the slack until they fit in `shards` bins."""
    largest_sizes = np.sort(sizes)[::-1][:shards]
    suffix_sums = sizes.sum() - np.cumsum(largest_sizes) + largest_sizes
    min_capacity = math.ceil(
        (suffix_sums / (shards - np.arange(len(suffix_sums)))).min()
    )
    slack = 0
    while (bins := pack_bins(sizes, min_capacity + slack)).max() >= shards:
        slack = max(1, 2 * slack)
    return bins


def _assign_shards(
    docs: DataFrame,
    group: Column | None,
    size: Column | None,
    get_capacity: Callable[[int], int],
    place: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    group = sanitized_text() if group is None else group
    size = stored_size() if size is None else size
    keyed_docs = stash(
        docs.select(
            F.unhex(F.sha2(F.to_json(F.struct(group.alias("group"))), 256))
            .substr(1, 16)
            .alias("key"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            doc_id(),
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").dropFields("shard", "slot").alias("document"),
        )
    )
    groups = stash(
        keyed_docs.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    bundled_groups = stash(_assign_bundles(groups, get_capacity))
    bundles = bundled_groups.groupBy("bundle").agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")
    )
    bundle_assignments = broadcast_if_small(place(bundles))
    group_assignments = stash(
        lookup_join(bundled_groups, bundle_assignments, "bundle").selectExpr(
            "key", "shard", "first_slot + before AS first_slot"
        )
    )

    skew_profile = SkewProfile(keyed_docs)
    ranked = with_running_aggregates(
        keyed_docs,
        ["key"],
        ["doc_id", "row"],
        skew_profile,
        earlier=sum_before(F.lit(1)),
    )
    return salted_lookup_join(
        ranked, group_assignments, "key", skew_profile, "row"
    ).selectExpr("document.*", "shard", "first_slot + earlier AS slot")


def _assign_bundles(groups: DataFrame, get_capacity: Callable[[int], int]) -> DataFrame:
    """Add each group's `bundle` and its row offset within that bundle (`before`)."""
    num_groups, total_size = groups.agg(
        F.count("*"), F.greatest(F.sum("size"), F.lit(1))
    ).first()
    capacity = get_capacity(total_size)
    num_partitions = max(
        1,
        math.ceil(num_groups / LANE_GROUPS),
        min(num_shuffle_partitions(groups), num_groups // LEAST_LANE_GROUPS),
    )
    # Bundle capacity is the shard capacity divided by a power of two, so that full bundles add up to a shard.
    base_halvings = math.ceil(math.log2(2 * TIER_BUNDLES * capacity / total_size))

    def bundle_partition(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key", ignore_index=True).assign(bundle=0)
        num_bundles = 0
        for halvings, tier in pdf.groupby("halvings"):
            bins = num_bundles + pack_bins(
                tier["size"].to_numpy(), capacity >> int(halvings)
            )
            pdf.loc[tier.index, "bundle"], num_bundles = (
                bins * num_partitions + key[0],
                bins.max() + 1,
            )
        row_offsets = pdf.groupby("bundle")["rows"].cumsum() - pdf["rows"]
        return pdf.assign(before=row_offsets).drop(columns=["lane", "halvings"])

    # Derive partition and tier from the same random value, so that nearly every partition packs a single tier.
    random_value = deterministic_uniform(0, F.col("key"))
    tier = F.floor(-F.log2(1 - random_value))
    partitioned = groups.withColumns(
        {
            "lane": F.floor(random_value * num_partitions),
            "halvings": F.greatest(tier + base_halvings, F.lit(0)),
        }
    )
    schema = "key binary, size long, rows long, bundle long, before long"
    return partitioned.groupBy("lane").applyInPandas(bundle_partition, schema)


def _pack_bundles(
    bundles: DataFrame, num_partitions: int, pack_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each `bundle` with its partition (`lane`), its partition-local `shard`, and its `first_slot` in that shard."""

    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bundle", ignore_index=True)
        pdf["shard"] = pack_fn(pdf["size"].to_numpy()).astype(np.int32)
        pdf["first_slot"] = pdf.groupby("shard")["rows"].cumsum() - pdf["rows"]
        return pdf.drop(columns=["size", "rows"])

    partitioned = bundles.withColumn(
        "lane", F.pmod(F.xxhash64("bundle"), F.lit(num_partitions))
    )
    return stash(
        partitioned.groupBy("lane").applyInPandas(
            pack_partition, "bundle long, lane long, shard int, first_slot long"
        )
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write sharded rows to a new folder as one Parquet file per shard, sorted by slot."""
    sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)
