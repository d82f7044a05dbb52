"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import zero_if_null, sum_amount
from stallbook.plans.star import Warehouse
from stallbook.sources.scratch import stash
from stallbook.sources.tables import PRODUCTS

RFM_COLUMNS = ("recency_days", "count_order", "customer_money")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 1),
    num_segments: int = 6,
) -> DataFrame:
    """Return recency, frequency, spend and a `segment` for each customer who ordered before `as_of`.

    k-means runs on log-transformed, standardized RFM features, so that a few very large accounts
    do not dominate the clustering. Segments are numbered from 0 in ascending order of spend.
    """
    customers = stash(
        Warehouse.at(spark, data_dir, [PRODUCTS])
        .where(F.col("order_created_date") < as_of)
        .all_facts("customer_id", "order_created_date", "product_price")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_created_date")).alias("recency_days"),
            F.count("*").alias("count_order"),
            zero_if_null(sum_amount("product_price")).alias("customer_money"),
        )
    )
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    feature_stats = (
        F.array(*map(aggregate, log_features)) for aggregate in (F.avg, F.stddev_pop)
    )
    num_customers, means, stddevs = customers.agg(F.count("*"), *feature_stats).first()
    if not num_customers:
        return customers.withColumn("segment", F.lit(0))

    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=20, tol=0.02).fit(customer_features)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(customer_features).select(
        *customers.columns, segment.alias("segment")
    )
