"""Predict a product's category from its name and description."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal, utc_midnight
from stallbook.functions.text import normalize_category
from stallbook.operators.joins import salted_lookup_join
from stallbook.operators.sizing import ensure_min_parallelism
from stallbook.operators.skew import SkewProfile
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import PRODUCTS, LOAD_TIMESTAMP

# Additive smoothing: the pseudocount added to every word's count in every category.
SMOOTHING = 0.3


def product_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict a category for each product that has none or was loaded on or after `cutoff`.

    The mart rejects customers whose top category is missing; these predictions can impute it.
    A naive Bayes classifier is trained on the full names and descriptions of earlier, labeled products.
    Products with no in-vocabulary words get the most frequent category.
    `actual_type` is the product's existing category, if any.
    """
    text = F.lower(F.concat_ws(" ", "product_name", "product_description"))
    # Deduplicate words so that a long description does not outweigh the name.
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0))
    is_training = F.isnotnull(normalize_category("product_type")) & (
        F.col(LOAD_TIMESTAMP) < timestamp_literal(utc_midnight(cutoff))
    )
    products = stash(
        ensure_min_parallelism(open_tables(spark, data_dir).read(PRODUCTS)).select(
            "product_id",
            normalize_category("product_type").alias("label"),
            words.alias("words"),
            is_training.alias("is_example"),
        )
    )
    training_set = products.where("is_example")
    scoring_set = products.where("NOT is_example")
    majority_class = (
        training_set.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    )
    predicted = F.coalesce(
        "best_label", F.lit(majority_class and majority_class.label).cast("string")
    )
    return scoring_set.join(
        _predict_labels(training_set, scoring_set), "product_id", "left"
    ).select(
        "product_id",
        predicted.alias("predicted_type"),
        F.col("label").alias("actual_type"),
    )


def _predict_labels(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    """For each product with an in-vocabulary word, predict the most likely label seen with any of its words.

    The model stays a DataFrame of counts, regardless of the number of words and labels. A label's score
    starts by treating all words as unseen, then adds a log-likelihood gain per word seen with that label.
    """
    word_counts = stash(
        training_set.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocabulary = word_counts.select("word").distinct()
    label_stats = training_set.groupBy("label").agg(
        F.log(F.count("*")).alias("prior"),
        F.log(
            SMOOTHING
            / (F.sum(F.size("words")) + SMOOTHING * max(1, vocabulary.count()))
        ).alias("unseen"),
    )

    product_words = scoring_set.select("product_id", F.explode("words").alias("word"))
    word_skew = SkewProfile(product_words)
    in_vocab_counts = (
        salted_lookup_join(
            product_words, vocabulary, "word", word_skew, "product_id", "left_semi"
        )
        .groupBy("product_id")
        .count()
    )
    gains = salted_lookup_join(
        product_words, word_counts, "word", word_skew, "product_id"
    ).groupBy("product_id", "label")
    gains = gains.agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("gain"))
    scored = salted_lookup_join(
        gains, stash(label_stats), "label", SkewProfile(training_set), "product_id"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    loss = F.round(-F.expr("prior + count * unseen + gain"), 9)
    best_label = F.min(F.struct(loss, "label"))["label"].alias("best_label")
    return (
        scored.join(in_vocab_counts, "product_id").groupBy("product_id").agg(best_label)
    )
