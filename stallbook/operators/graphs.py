"""Graph algorithms built from joins and aggregations. No step collects a node's neighbours in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.execution import cached
from stallbook.operators.joins import auto_salted_lookup_join
from stallbook.operators.sizing import (
    broadcast_limit,
    is_auto_broadcastable,
    measure_total_bytes,
    estimate_num_partitions,
)
from stallbook.operators.skew import HotKeys, SkewProfile
from stallbook.sources.scratch import stash

# PageRank iterations between score checkpoints. This bounds the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 4


def component_roots(edges: DataFrame) -> DataFrame:
    """Find connected components, returning each non-root `node` with its component's smallest node as `parent`.

    `edges` has the same two columns, with `parent` less than `node`. The algorithm alternates large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    edges = stash(edges.distinct())
    if is_auto_broadcastable(edges):
        return _as_stars(edges)
    # Most nodes are leaves. Exclude them from the iterations, then assign them their parent's root.
    flagged_edges = stash(
        auto_salted_lookup_join(edges, _non_star_nodes(edges), "node", "left")
    )
    roots = _as_stars(flagged_edges.where("is_junction").drop("is_junction"))
    return roots.union(
        _link_to_grandparents(flagged_edges.where("is_junction IS NULL"), roots)
    )


def _as_stars(edges: DataFrame) -> DataFrame:
    while _non_star_nodes(edges).count():
        large_star = stash(_link_to_grandparents(edges, edges))
        edges = stash(_small_star(large_star))
    return edges


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other edge. A star graph has no such nodes."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS is_junction"))
        .where("is_junction")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_grandparents(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's smallest parent in `parent_edges`, if it has one."""
    grandparents = _min_parents(parent_edges).withColumnRenamed("node", "parent")
    return auto_salted_lookup_join(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    with_min_parent = auto_salted_lookup_join(edges, _min_parents(edges), "node")
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def bipartite_pagerank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return the weighted PageRank `score` and number of `neighbours` for each node in `ranked_col`.

    `edges` has one row per (`ranked_col`, `other_col`) pair, with its `weight`. All scores
    start at 1 and are updated simultaneously. Because a score depends only on the opposite side's
    previous scores, each iteration needs to compute just one of the two sides.
    """
    edges = stash(edges)
    nodes = stash(edges.groupBy(ranked_col).agg(F.count("*").alias("neighbours")))
    with ExitStack() as caches:
        if measure_total_bytes(nodes) <= broadcast_limit(nodes):
            # The ranked nodes fit in a broadcast, and their count bounds the degree of every node on the other side.
            inbound = caches.enter_context(
                _partition_edges(edges, HotKeys((other_col,)), ranked_col)
            )
            outbound = _PropagationDirection(
                inbound.edges, HotKeys((ranked_col,)), other_col, join="broadcast"
            )
        else:
            inbound = caches.enter_context(
                _partition_edges(edges, SkewProfile(edges).hot([other_col]), ranked_col)
            )
            outbound = caches.enter_context(
                _partition_edges(edges, SkewProfile(edges).hot([ranked_col]), other_col)
            )

        initial_senders = edges.groupBy(other_col if iterations % 2 else ranked_col)
        scores = initial_senders.agg(
            F.lit(1.0).alias("score"), F.sum("weight").alias("strength")
        )
        for remaining in reversed(range(iterations)):
            scores = (outbound if remaining % 2 else inbound).pass_on(scores, damping)
            if remaining % CHECKPOINT_INTERVAL == 0:
                scores = stash(scores)
    return nodes.join(scores.drop("strength"), ranked_col)


@dataclass(frozen=True)
class _PropagationDirection:
    """One direction of score propagation, from the nodes in column `senders.key` to those in `receivers`."""

    edges: DataFrame
    senders: HotKeys
    receivers: str
    join: str = "merge"

    def pass_on(self, scores: DataFrame, damping: float) -> DataFrame:
        """Compute each receiver's next `score` and its `strength`, the total edge weight used to normalize that score."""
        contributions = self.senders.replicate(
            scores.selectExpr(*self.senders.key, "score / strength AS share")
        )
        by_receiver = self.edges.join(
            contributions.hint(self.join), self.senders.salted_key
        ).groupBy(self.receivers)
        score = 1 - damping + damping * F.sum(F.col("share") * F.col("weight"))
        return by_receiver.agg(score.alias("score"), F.sum("weight").alias("strength"))


@contextmanager
def _partition_edges(
    edges: DataFrame, senders: HotKeys, receivers: str
) -> Iterator[_PropagationDirection]:
    """Partition, sort and cache the edges by sender once, so that later joins shuffle only the scores."""
    partitioned_edges = senders.salt(edges, receivers).repartition(
        estimate_num_partitions(edges), *senders.salted_key
    )
    with cached(
        partitioned_edges.sortWithinPartitions(*senders.salted_key)
    ) as cached_edges:
        # Spark uses a cache's partitioning and sort order only after the cache is materialized.
        cached_edges.count()
        yield _PropagationDirection(cached_edges, senders, receivers)
