"""Near-duplicate detection with b-bit MinHash.

Documents that share an LSH band bucket are candidates. Their packed signatures filter out most
pairs, and the rest are verified on their full shingle sets. Verified pairs are the edges of a graph
whose connected components are the duplicate groups.

Buckets are never expanded into all pairs, but no edge that affects the components is missed:

* A pair within one component cannot change the groups. Bucket members are therefore first compared
  with the most central member, which resolves nearly every true duplicate group.
* An oversized bucket that is still unresolved holds many pairs just below the threshold, which
  signature estimates cannot distinguish from matches. Its members are rebucketed by their rarest
  shingles, at least one of which similar sets must share (the prefix and positional filters of
  Xiao et al., "Efficient Similarity Joins", 2008). Members with no possible match in such a bucket
  are dropped from it, so pages that only share a template are never compared.
* Each later pass uses as pivots the member with the loosest size bound and a sample from outside the
  bucket's largest component. Pivots are compared with the members of other components and then
  removed, until a single component is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.components import find_connected_components
from stallbook.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    filter_kept_docs,
    adaptive_lookup,
)
from stallbook.llm.signatures import SKETCH_SCHEMA, MinHash
from stallbook.llm.tasks import map_slices
from stallbook.operators.execution import run_concurrently
from stallbook.operators.joins import lookup_join, salted_lookup_join
from stallbook.operators.skew import SkewProfile, row_position
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.scratch import stash

# Buckets with more members than this are oversized.
CROWD = 32

# The pivot count grows by this factor each pass, so even the largest bucket needs few passes.
PIVOT_GROWTH = 64

# A slice's shingles are read once per permutation, so they should fit in the CPU cache.
_SLICE_BYTES = 1 << 20

_EDGE_SCHEMA = "node long, parent long"
_NODE_COLUMNS = ["node", "n_shingles", "signature", "centrality", "component"]
_MEMBER_COLUMNS = ["bucket", "largest_partner", *_NODE_COLUMNS]


def near_duplicate_groups(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    that is the document's own id. Texts are never truncated. A text that is null or has no words has
    no shingles and matches nothing. A row with a null id also matches nothing; it gets a null
    component and is kept. Rows that share an id count as one document. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    sketches = map_slices(texts, scheme.sketch, SKETCH_SCHEMA, _SLICE_BYTES)
    sketches = stash(
        sketches.withColumn(
            "set_digest", F.when(F.isnotnull("doc_id"), F.col("set_digest"))
        )
    )

    # Documents with identical shingle sets are represented by the one with the smallest id.
    by_digest = sketches.where("set_digest IS NOT NULL").groupBy("set_digest")
    duplicate_sets = stash(
        by_digest.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    sketches = adaptive_lookup(
        sketches,
        duplicate_sets,
        "set_digest",
        SkewProfile(sketches),
        row_position(),
        "left",
    )
    sketches = sketches.withColumn("node", F.coalesce("first_id", "doc_id"))

    parents = _find_duplicate_components(
        sketches.where("set_digest IS NOT NULL AND node = doc_id"), texts, scheme
    )
    return adaptive_lookup(
        sketches, parents, "node", SkewProfile(sketches), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, node) AS component_id",
        "component_id <=> doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`. Duplicate rows are kept once."""
    return filter_kept_docs(docs, near_duplicate_groups(docs, scheme))


def _find_duplicate_components(
    representatives: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Map each non-root `node` to its component's root (the smallest node), returned as `parent`."""
    members, texts = _bucket_members(representatives, texts, scheme)
    parents = create_small_dataframe(representatives.sparkSession, [], _EDGE_SCHEMA)
    num_pivots = 1
    while (unresolved := _find_unresolved_buckets(members)) is not None:
        if num_pivots == PIVOT_GROWTH:
            unresolved = _split_oversized_buckets(unresolved, texts, scheme)
        marked = _with_pivots(unresolved, num_pivots)
        pairs = stash(_candidate_pairs(marked, scheme))
        if (
            not pairs.isEmpty()
            and not (edges := stash(_confirmed(pairs, texts, scheme))).isEmpty()
        ):
            parents = find_connected_components(parents.union(edges))

        remaining = lookup_join(
            marked.where("NOT is_pivot AND NOT is_last_pass"), parents, "node", "left"
        )
        members = remaining.withColumn(
            "component", F.coalesce("parent", "node")
        ).select(_MEMBER_COLUMNS)
        num_pivots *= PIVOT_GROWTH
    return parents


def _bucket_members(
    representatives: DataFrame, texts: DataFrame, scheme: MinHash
) -> list[DataFrame]:
    """Return the members of LSH buckets with more than one entry, and the texts of only those documents."""
    entries = representatives.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stash(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    entries = stash(
        adaptive_lookup(
            entries, shared_buckets, "bucket", SkewProfile(entries), row_position()
        ).distinct()
    )

    # Centrality favors the source document, which shares the most and the largest buckets with its variants.
    nodes = broadcast_if_small(
        stash(entries.groupBy("node").agg(F.sum("size").alias("centrality")))
    )
    node_attrs = lookup_join(
        representatives.select("node", "n_shingles", "signature"), nodes, "node"
    ).distinct()
    size = F.col("n_shingles")
    node_attrs = node_attrs.withColumns(
        {
            "component": F.col("node"),
            "largest_partner": scheme.largest_partner(size, size),
        }
    )
    candidate_texts = lookup_join(
        texts.withColumnRenamed("doc_id", "node"), nodes, "node", "left_semi"
    ).distinct()
    members = lookup_join(entries.drop("size"), node_attrs, "node")
    return run_concurrently(
        texts.sparkSession, partial(stash, members), partial(stash, candidate_texts)
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame | None:
    """Return the members of buckets that span multiple components, or None if there are none.

    Adds the bucket's `size`, its largest component (`main`), the number of members outside that
    component (`outsiders`), and the member whose size bound most exceeds its own size (`hub`).
    """
    size_slack = F.col("largest_partner") - F.col("n_shingles")
    components = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.max("centrality").alias("centrality"),
        F.max(F.struct(size_slack, "node")).alias("hub"),
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("members").alias("size"),
        F.max(F.struct("members", "centrality", "component"))["component"].alias(
            "main"
        ),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max("hub")["node"].alias("hub"),
    )
    buckets = stash(buckets.where("outsiders > 0"))
    return (
        None
        if buckets.isEmpty()
        else stash(
            adaptive_lookup(members, buckets, "bucket", SkewProfile(members), "node")
        )
    )


def _split_oversized_buckets(
    unresolved: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Rebucket the members of oversized buckets, with one bucket for each of their rarest shingles."""
    is_oversized = F.col("size") > CROWD
    nodes = stash(unresolved.where(is_oversized).select(_NODE_COLUMNS).distinct())
    if nodes.isEmpty():
        return unresolved
    prefixes = _rarest_shingles(
        lookup_join(
            texts, broadcast_if_small(nodes.select("node")), "node", "left_semi"
        ),
        scheme,
    )
    rebucketed = _find_unresolved_buckets(
        stash(
            lookup_join(
                _apply_size_filter(stash(prefixes)), nodes, ["node", "n_shingles"]
            )
        )
    )
    unchanged = unresolved.where(~is_oversized)
    return unchanged if rebucketed is None else unchanged.unionByName(rebucketed)


def _rarest_shingles(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Apply the prefix filter: return as `bucket` each shingle that could be the rarest shared with a similar text.

    The overlap is then limited to that shingle and the text's more frequent ones, which bounds the size of a match.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = scheme.hashed_sets(batch["text"])
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        per_text = (batch["node"].to_numpy(), batch["version"].to_numpy(), sizes)
        return [
            *(np.repeat(values, sizes) for values in per_text),
            np.concatenate(shingle_sets).view(np.int64),
        ]

    schema = "node long, version long, n_shingles long, bucket long"
    shingles = stash(
        map_slices(
            texts.withColumn("version", F.xxhash64("text")), explode_shingles, schema
        )
    )
    counts = stash(shingles.groupBy("bucket").count().where("count > 1"))
    with_counts = adaptive_lookup(
        shingles, counts, "bucket", SkewProfile(shingles), "node"
    )

    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node", "version").orderBy(F.desc("count"), "bucket"))
        .cast("long")
    )
    prefixes = with_counts.withColumn("shared", max_overlap).where(
        f"100 * shared >= {scheme.percent} * n_shingles"
    )
    max_match_size = scheme.largest_partner(F.col("n_shingles"), F.col("shared"))
    return prefixes.select(
        "bucket", "node", "n_shingles", max_match_size.alias("largest_partner")
    )


def _apply_size_filter(entries: DataFrame) -> DataFrame:
    """Filter materialized entries to those whose size allows a match in their bucket, using one aggregate per bucket.

    The smaller side of any match has `largest_partner >= n_shingles`. Each side's size bound must
    therefore cover the smallest such member, and its size must not exceed the largest bound among them.
    """
    smaller_sides = entries.where("largest_partner >= n_shingles").groupBy("bucket")
    bounds = stash(
        smaller_sides.agg(
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("reach"),
        )
    )
    with_bounds = adaptive_lookup(
        entries, bounds, "bucket", SkewProfile(entries), "node"
    )
    return with_bounds.where(
        "largest_partner >= smallest AND n_shingles <= reach"
    ).select(entries.columns)


def _with_pivots(unresolved: DataFrame, num_pivots: int) -> DataFrame:
    """Flag about `num_pivots` members of each bucket as pivots, and flag buckets that need no further pass."""
    is_main = F.col("component") == F.col("main")
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(num_pivots)), F.col("outsiders")) < num_pivots
    )
    is_pivot = (
        is_main
        if num_pivots == 1
        else (~is_main & is_sampled) | (F.col("node") == F.col("hub"))
    )
    return unresolved.withColumns(
        {"is_pivot": is_pivot, "is_last_pass": F.col("outsiders") <= num_pivots}
    )


def _candidate_pairs(marked: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair pivots with members of other components in the same bucket, filtered by size and estimated similarity."""
    pivot_columns = ("node", "component", "n_shingles", "largest_partner", "signature")
    pivots = marked.where("is_pivot").select(
        "bucket", *(F.col(name).alias(f"pivot_{name}") for name in pivot_columns)
    )
    return (
        salted_lookup_join(marked, pivots, "bucket", SkewProfile(marked), "node")
        .where(
            "n_shingles <= pivot_largest_partner AND pivot_n_shingles <= largest_partner"
        )
        .where("component != pivot_component AND NOT (is_pivot AND node < pivot_node)")
        .where(scheme.estimate("signature", "pivot_signature") >= scheme.least_estimate)
        .selectExpr(
            "greatest(node, pivot_node) AS node", "least(node, pivot_node) AS parent"
        )
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
    skew_profile = SkewProfile(pairs)
    for join_key, other_key in (("node", "parent"), ("parent", "node")):
        text_lookup = texts.select(
            F.col("node").alias(join_key),
            F.col("text").cast("binary").alias(f"{join_key}_text"),
        )
        pairs = salted_lookup_join(
            pairs, text_lookup, join_key, skew_profile, other_key
        )

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs for the same document tend to be adjacent, so a small cache is enough.
        get_shingles = lru_cache(maxsize=4)(scheme.shingles)
        for batch in batches:
            text_pairs = zip(batch["node_text"], batch["parent_text"])
            is_match = [
                scheme.are_similar(
                    get_shingles(left.as_py()), get_shingles(right.as_py())
                )
                for left, right in text_pairs
            ]
            yield batch.select(["node", "parent"]).filter(
                pa.array(is_match, pa.bool_())
            )

    return pairs.mapInArrow(verify_pairs, _EDGE_SCHEMA)
