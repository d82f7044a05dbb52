"""Mix sources to target weights by upsampling small sources and downsampling large ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    BROADCAST_BYTES,
    WHITESPACE,
    doc_id,
    deterministic_uniform,
    sanitized_text,
)
from stallbook.operators.joins import null_safe_lookup_join
from stallbook.operators.ordered import sum_before, with_running_aggregates
from stallbook.operators.sizing import try_broadcast
from stallbook.operators.skew import HotKeys, SkewProfile
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.scratch import stash

# Adds a `weight` column to a materialized DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, falling back to `default`. The key None matches the null source."""
    _validate_weights([*weights.values(), default])
    weight_rows = [
        {"name": name, "listed": float(weight)} for name, weight in weights.items()
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = F.broadcast(
            create_small_dataframe(
                sources.sparkSession, weight_rows, "name string, listed double"
            )
        )
        weight = F.coalesce("listed", F.lit(float(default))).alias("weight")
        return sources.join(weights_df, F.expr("source <=> name"), "left").select(
            *sources.columns, weight
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("is_null", F.isnull("source"))
        ranked_sources = with_running_aggregates(
            with_null_flag, [], ["is_null", "source"], turn=sum_before(F.lit(1))
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
        return ranked_sources.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none below zero.")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a mixture of `budget` times the corpus word count, allocated to sources by weight.

    Each source is capped at `max_repeats` times its own word count. Any shortfall is redistributed to
    the other sources by weight; if they also reach their caps, the mixture falls short of the budget.

    Independent sampling can miss a small source's target by a wide margin, so each source is sampled with
    `tries` seeds and the closest trial is used. This biases the sampling probability of documents that make up
    a large part of their source. With a single trial, every probability is exactly the rate's fractional part.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    tries: int = 32

    def __post_init__(self) -> None:
        if self.tries < 1 or min(self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs at least one try, and neither budget nor repeats below zero."
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the per-row sampling plan for `mix_sources`, including the rows it drops.

    Returns `doc_id`, `size` (word count), `source_size`, `target` (the source's target word count), `taken`
    (words the row contributes across all copies), `source`, `rate` and `copies`.
    """
    doc_sizes = _measured(docs, config)
    plan = _join_sampling_rates(
        doc_sizes, _plan_source_sampling(doc_sizes, config)
    ).withColumn("copies", _copy_count(F.col("best_try")))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample `docs`, which must have a `source` column, to the configured mixture. Copies keep their id.

    A source's sampling rate is its target divided by its size. Each row is emitted floor(rate) times, plus once
    more with probability equal to the rate's fractional part. Sampling hashes the source's seed and the row's
    id, so reruns are deterministic. Duplicate rows are each counted and get the same number of copies. Rows
    with a null id are hashed by text. If several seeds are equally close to the target, the first is used.

    Null is treated as a regular source. Words are counted over the whole text, and a null text has none.
    A source with no words has a rate of 0. Empty input returns no rows.
    """
    keyed_docs = docs.select(
        _source(), _sampling_value(config), F.struct("*").alias("document")
    )
    docs_with_rates = _join_sampling_rates(
        keyed_docs, _plan_source_sampling(_measured(docs, config), config)
    )
    copies = F.array_repeat(F.lit(0), _copy_count(F.col("best_try")))
    return docs_with_rates.select("document", F.explode(copies)).select("document.*")


def _measured(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    return stash(
        docs.select(doc_id(), _source(), _word_count(), _sampling_value(config))
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _word_count() -> Column:
    return (
        F.regexp_count(sanitized_text(), F.lit(f"[^{WHITESPACE}]+"))
        .cast("long")
        .alias("size")
    )


def _sampling_value(config: MixtureConfig) -> Column:
    return deterministic_uniform(
        config.seed, doc_id(), F.when(F.isnull("doc_id"), sanitized_text())
    ).alias("draw")


def _plan_source_sampling(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's `best_try` to the result of `_compute_sampling_rates`, aggregating all trials in one pass."""
    rates = _compute_sampling_rates(doc_sizes, config)
    sampled_words = F.array(
        *(
            F.sum(F.col("size") * _copy_count(F.lit(trial)))
            for trial in range(config.tries)
        )
    )
    trial_totals = (
        _join_sampling_rates(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(sampled_words.alias("taken"))
    )
    abs_errors = F.transform(
        "taken", lambda word_count: F.abs(word_count - F.col("target"))
    )
    best_trial = F.array_position(abs_errors, F.array_min(abs_errors)) - 1
    return stash(
        trial_totals.select(*rates.columns, best_trial.cast("int").alias("best_try"))
    )


def _compute_sampling_rates(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `source_size`, `target` and `rate` per `source`. There may be as many sources as documents."""
    sources = config.weigh(
        stash(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources = stash(
        sources.withColumn("most", F.col("source_size") * float(config.max_repeats))
    )
    allocation = F.col("weight") * _words_per_weight(sources, config.budget)
    rate = F.when(allocation >= F.col("most"), float(config.max_repeats)).otherwise(
        allocation / F.col("source_size")
    )
    rate = F.when(F.col("source_size") > 0, rate).otherwise(0.0)
    return stash(
        sources.select(
            "source",
            "source_size",
            F.least(allocation, "most").alias("target"),
            rate.alias("rate"),
        )
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight to sources below their cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. For each source, assume all earlier
    sources are capped and divide the remaining budget by the remaining weight. This ratio increases
    for as long as the assumption holds, so its maximum is the solution.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted_sources = sources.where("weight > 0").withColumn(
        "full_at", F.col("most") / F.col("weight")
    )
    running_totals = with_running_aggregates(
        weighted_sources,
        [],
        ["full_at", "source"],
        given=sum_before("most"),
        spent=sum_before("weight"),
    )
    unit_allocation = (budget * total_words - F.col("given")) / F.greatest(
        total_weight - F.col("spent"), "weight"
    )
    return running_totals.agg(F.max(unit_allocation)).first()[0]


def _join_sampling_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    broadcast_rates = try_broadcast(rates, BROADCAST_BYTES)
    if broadcast_rates is None:
        return null_safe_lookup_join(
            df, rates, SkewProfile(df).hot(["source"]), "draw", "inner"
        )
    return null_safe_lookup_join(
        df, broadcast_rates, HotKeys(("source",)), "draw", "inner"
    )


def _copy_count(trial: Column) -> Column:
    base_copies = F.floor("rate")
    draw = deterministic_uniform(0, F.col("draw"), trial)
    return (base_copies + (draw < F.col("rate") - base_copies).cast("int")).cast("int")
