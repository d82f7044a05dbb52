"""Predict which customers will order again."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import shift_month
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import FACTS

# Lookback windows for the order count features, in addition to the all-time count.
RECENT_DAYS = (90, 365)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """For each customer who ordered before `cutoff`, predict the probability of an order in the next `months` months.

    A logistic regression is trained on the preceding period, whose labels are known by `cutoff`.
    Features come only from order creation dates. `ordered_again` is the actual outcome.
    """
    training_cutoff = shift_month(cutoff, -months)
    horizon_end = shift_month(cutoff, months)
    customers = stash(
        open_tables(spark, data_dir)
        .read(FACTS)
        .where(F.col("order_created_date") < horizon_end)
        .groupBy("customer_id")
        .agg(
            _purchase_features(training_cutoff).alias("habits_then"),
            _has_order_between(training_cutoff, cutoff).cast("double").alias("label"),
            _purchase_features(cutoff).alias("habits_now"),
            _has_order_between(cutoff, horizon_end).alias("ordered_again"),
        )
    )
    training_set = customers.where("habits_then IS NOT NULL").withColumn(
        "features", array_to_vector("habits_then")
    )
    probability = _fitted_probability(training_set, F.col("habits_now")).alias(
        "probability"
    )
    return customers.where("habits_now IS NOT NULL").select(
        "customer_id", probability, "ordered_again"
    )


def _fitted_probability(training_set: DataFrame, features: Column) -> Column:
    """Fit the regression and return it as a Column expression, to score rows without sending a model to executors."""
    num_examples, num_positives = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        # With only one class there is nothing to fit; Laplace smoothing keeps the estimate away from 0 and 1.
        return F.lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(
        regParam=0.001, maxIter=25, tol=1e-4, aggregationDepth=3
    ).fit(training_set)
    terms = (
        features[index] * weight
        for index, weight in enumerate(model.coefficients.tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _purchase_features(as_of: date) -> Column:
    """Return log-transformed recency, tenure and order counts as of a date, or null if there are no earlier orders."""
    age_days = F.when(
        F.col("order_created_date") < as_of,
        F.datediff(F.lit(as_of), "order_created_date"),
    )
    features = [
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        *(F.count_if(age_days <= days) for days in RECENT_DAYS),
    ]
    return F.when(F.count(age_days) > 0, F.array(*map(F.log1p, features)))


def _has_order_between(start: date, end: date) -> Column:
    return F.bool_or(
        (F.col("order_created_date") >= start) & (F.col("order_created_date") < end)
    )
