"""Recommend craftsmen to customers based on order history.

Comparing every customer with every craftsman, or all pairs of a customer's craftsmen, does not
scale. Instead, each customer is represented by one anchor: their highest-affinity craftsman.
Pairing the anchor with the customer's other craftsmen takes one row per customer-craftsman pair, and
gives every anchor a ranked list of similar craftsmen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join, salted_lookup_join
from stallbook.operators.ordered import sum_before, with_running_aggregates
from stallbook.operators.ranking import top_n_per_group
from stallbook.operators.skew import SkewProfile
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import FACTS

# Affinity is orders / sqrt(the craftsman's customer count). This prior is added to the count so that one
# order from a little-known craftsman does not outrank many from an established one.
PRIOR_CUSTOMERS = 10

# A ranked list holds an anchor's similar craftsmen or, for `fallback`, all craftsmen by customer count.
_LIST_KEY = ["fallback", "anchor"]
_PAIR_KEY = ["customer_id", "craftsman_id"]

# Generate list positions in blocks to bound the array size per row.
_BLOCK_SIZE = 10_000


def craftsman_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    places: int = 10,
) -> DataFrame:
    """Return each customer's top `places` craftsmen, excluding any they ordered from before `cutoff`.

    Only orders created before `cutoff` are used. If an anchor's list is too short, it is padded with
    the most popular craftsmen.
    """
    facts = (
        open_tables(spark, data_dir)
        .read(FACTS)
        .where(F.col("order_created_date") < cutoff)
    )
    history = stash(facts.groupBy(*_PAIR_KEY).agg(F.count("*").alias("orders")))
    skew = SkewProfile(history)
    popularity = history.groupBy("craftsman_id").agg(F.count("*").alias("customers"))

    affinity = F.struct(
        F.col("orders") / F.sqrt(F.col("customers") + PRIOR_CUSTOMERS), "craftsman_id"
    )
    customer_anchors = stash(
        salted_lookup_join(
            history, popularity, "craftsman_id", skew, spread_by="customer_id"
        )
        .groupBy("customer_id")
        .agg(
            F.max(affinity)["craftsman_id"].alias("anchor"), F.count("*").alias("known")
        )
    )
    history_with_anchors = salted_lookup_join(
        history, customer_anchors, "customer_id", skew, spread_by="craftsman_id"
    )
    ranked_lists = stash(_build_ranked_lists(history_with_anchors, popularity))

    # Deduplicate craftsmen that appear in both lists, keeping the rank from the similarity list.
    unseen_candidates = (
        _generate_candidates(customer_anchors, ranked_lists, places)
        .groupBy(*_PAIR_KEY)
        .agg(F.min(F.struct("fallback", "place")).alias("rank"))
        .join(history, _PAIR_KEY, "left_anti")
    )
    return top_n_per_group(unseen_candidates, ["customer_id"], ["rank"], places).select(
        "customer_id", "position", "craftsman_id"
    )


def _build_ranked_lists(
    history_with_anchors: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Build the similarity and fallback lists, with each craftsman's zero-based position in `place`."""
    similar = (
        history_with_anchors.where("craftsman_id <> anchor")
        .selectExpr(
            "stack(2, anchor, craftsman_id, craftsman_id, anchor) AS (anchor, craftsman_id)",
            "orders",
        )
        .groupBy(F.lit(False).alias("fallback"), "anchor", "craftsman_id")
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        .agg((-F.sum(F.round(1000 * F.log1p("orders")).cast("long"))).alias("distance"))
    )
    popular = popularity.selectExpr(
        "true AS fallback", "0L AS anchor", "craftsman_id", "-customers AS distance"
    )
    return with_running_aggregates(
        stash(similar.union(popular)),
        _LIST_KEY,
        ["distance", "craftsman_id"],
        place=sum_before(F.lit(1)),
    )


def _generate_candidates(
    customer_anchors: DataFrame, ranked_lists: DataFrame, places: int
) -> DataFrame:
    """Select enough of each customer's ranked lists to include their top `places` unseen craftsmen.

    In the worst case all previously seen craftsmen rank first, so a depth of `known + places` is enough.
    """
    list_lengths = (
        ranked_lists.where("NOT fallback")
        .groupBy("anchor")
        .agg(F.count("*").alias("length"))
    )
    lookup_depths = stash(
        lookup_join(customer_anchors, list_lengths, "anchor", "left")
        .withColumn("depth", F.col("known") + places)
        .selectExpr(
            "customer_id",
            "stack(2, false, anchor, least(depth, coalesce(length, 0)), true, 0L, if(length >= depth, 0, depth))"
            " AS (fallback, anchor, depth)",
        )
        .where("depth > 0")
    )
    positions = lookup_depths.withColumn(
        "block", F.expr(f"explode(sequence(0, depth - 1, {_BLOCK_SIZE}))")
    ).withColumn(
        "place",
        F.expr(f"explode(sequence(block, least(block + {_BLOCK_SIZE}, depth) - 1))"),
    )
    return salted_lookup_join(
        positions,
        ranked_lists,
        [*_LIST_KEY, "place"],
        SkewProfile(positions),
        spread_by="customer_id",
    )
