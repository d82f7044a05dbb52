"""Graph analyses: customer identity resolution and PageRank on the customer-craftsman graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.text import normalize_email, null_if_blank
from stallbook.operators.graphs import bipartite_pagerank, component_roots
from stallbook.operators.joins import auto_salted_lookup_join
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import CUSTOMERS, FACTS


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer row to an identity cluster, labeled with the cluster's lowest customer ID.

    Rows are linked if they share an email (ignoring ASCII case and surrounding spaces) or a name and
    birthday. Clusters are the connected components. Null or blank values never link rows.
    """
    customers = open_tables(spark, data_dir).read(CUSTOMERS)
    email_key = F.concat(F.lit("@"), normalize_email("customer_email"))
    birthday_name_key = F.concat(
        F.col("customer_birthday").cast("string"),
        F.lit(" "),
        null_if_blank("customer_name"),
    )
    match_keys = customers.select(
        "customer_id", F.explode(F.array(email_key, birthday_name_key)).alias("trait")
    ).dropna()

    # Linking each row only to the lowest ID with the same key gives the same components as linking all pairs.
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("parent"), F.count("*").alias("rows")
    )
    edges = auto_salted_lookup_join(match_keys, key_stats.where("rows > 1"), "trait")
    members = component_roots(
        edges.where("parent < customer_id").selectExpr("customer_id AS node", "parent")
    )

    cluster_sizes = members.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    clustered = auto_salted_lookup_join(members, cluster_sizes, "parent").unionByName(
        cluster_sizes.withColumn("node", F.col("parent"))
    )
    return customers.join(
        clustered.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(parent, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def craftsman_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each craftsman's customer count and PageRank in the customer-craftsman graph.

    Edges are weighted by order count. A customer who buys from few craftsmen contributes more rank
    to each of them than one who buys from many.
    """
    facts = open_tables(spark, data_dir).read(FACTS)
    edges = facts.groupBy("craftsman_id", "customer_id").agg(
        F.count("*").alias("weight")
    )
    ranks = bipartite_pagerank(
        edges, "craftsman_id", "customer_id", iterations, damping
    )
    return ranks.select("craftsman_id", F.col("neighbours").alias("customers"), "score")
