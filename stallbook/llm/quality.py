"""A weakly supervised quality classifier (based on Ratner et al., "Data Programming", 2016).

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement, which turns a document's votes into a probability that it is good.
These soft labels train a linear scorer over hashed features, which also scores the documents
on which every labeller abstains.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    offsets_to_row_indices,
    splitmix64,
)
from stallbook.llm.corpus import (
    doc_id,
    select_id_and_text,
    deterministic_uniform,
    sanitized_text,
)
from stallbook.llm.tasks import map_slices, iter_slices, ship_package_to_workers
from stallbook.llm.text_signals import (
    GOOD,
    LABELLERS,
    Labeller,
    TextSignals,
    compute_signals,
    apply_labellers,
)
from stallbook.sources.files import FileSystemClient

# Maximum number of documents used to fit the scorer. Accuracy estimation and scoring always use all documents.
SAMPLE_SIZE = 10_000

# Words are hashed into the first half of the features, and binned signals into the second.
NUM_FEATURES = 1 << 13

_SIGNAL_BINS = 10
_EPOCHS = 4
_BATCH_SIZE = 64
_LEAST_STEPS = 300
_LEARNING_RATE = 0.3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(GOOD) for each row of votes, assuming independent labeller errors and a uniform class prior."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, from the distinct rows of `votes` and their `counts`.

    Every labeller starts with a few pseudo-counts at better-than-chance accuracy. This prior breaks
    the symmetry between the classes, and keeps a labeller that never votes away from 0 or 1.
    """
    pseudo_count, prior_accuracy = 10, 0.7
    vote_counts = (votes != 0) * counts[:, None]
    accuracies = np.full(votes.shape[1], prior_accuracy)
    for _ in range(max_iterations):
        p_good = posterior(votes, accuracies)[:, None]
        expected_correct = (
            vote_counts * np.where(votes == GOOD, p_good, 1 - p_good)
        ).sum(axis=0)
        accuracies, previous = (expected_correct + pseudo_count * prior_accuracy) / (
            vote_counts.sum(axis=0) + pseudo_count
        ), accuracies
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, signals: TextSignals, word_hashes: np.ndarray) -> _SparseFeatures:
        """Build the features, weighting words by the square root of their relative frequency to normalize for length."""
        num_texts = len(signals.words)
        half = NUM_FEATURES // 2
        ratios = [values for name, values in vars(signals).items() if name != "words"]
        bins = np.stack(
            [np.log2(signals.words + 1), *(ratio * _SIGNAL_BINS for ratio in ratios)],
            axis=1,
        )
        signal_columns = (
            splitmix64(bins.astype(np.int64) * bins.shape[1] + np.arange(bins.shape[1]))
            % half
            + half
        )

        row_starts = np.arange(num_texts, dtype=np.uint64) * NUM_FEATURES
        flat_indices = np.concatenate(
            [
                np.repeat(row_starts, signals.words) + word_hashes % half,
                (row_starts[:, None] + signal_columns).ravel(),
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_indices, columns = np.divmod(flat_indices.astype(np.int64), NUM_FEATURES)
        values = np.sqrt(
            counts / np.where(columns < half, signals.words[row_indices], 1)
        )
        return cls(
            counts_to_offsets(np.bincount(row_indices, minlength=num_texts)),
            columns.astype(np.int16),
            values.astype(np.float32),
        )

    def rows(self, start: int, stop: int) -> _SparseFeatures:
        offsets = self.bounds[start : stop + 1]
        return _SparseFeatures(
            offsets - offsets[0],
            self.columns[offsets[0] : offsets[-1]],
            self.values[offsets[0] : offsets[-1]],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.columns], self.bounds[:-1])


def _fit_weights(features: _SparseFeatures, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to soft labels with mini-batch AdaGrad."""
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sum = np.ones(NUM_FEATURES)
    batch_starts = range(0, len(targets), _BATCH_SIZE)
    for step in range(
        max(_EPOCHS * len(batch_starts), _LEAST_STEPS) if batch_starts else 0
    ):
        start = batch_starts[step % len(batch_starts)]
        batch = features.rows(start, start + _BATCH_SIZE)
        errors = _sigmoid(batch.times(weights)) - targets[start : start + _BATCH_SIZE]
        gradient = np.bincount(
            batch.columns,
            batch.values * errors[offsets_to_row_indices(batch.bounds)],
            NUM_FEATURES,
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """The labellers' estimated `accuracies`, and the scorer's `weights`."""

    accuracies: Mapping[str, float]
    weights: tuple[float, ...]

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that `text` is good, or 0 if it has no words."""
        ship_package_to_workers(spark)
        weights = np.array(self.weights)

        def score_slice(texts: pa.Array) -> np.ndarray:
            signals, word_hashes = compute_signals(texts)
            return _sigmoid(_SparseFeatures.of(signals, word_hashes).times(weights)) * (
                signals.words > 0
            )

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            score_slice(texts[row_slice])
                            for row_slice in iter_slices(texts)
                        ),
                    ]
                )
            )

        return F.arrow_udf(quality_score, "double")(sanitized_text())

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystemClient(spark, path).create_text(path, json.dumps(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        saved = json.loads(FileSystemClient(spark, path).read_text(path))
        return cls(saved["accuracies"], tuple(saved["weights"]))


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> QualityModel:
    """Estimate labeller accuracies from all documents, and fit the scorer on at most `sample_size` of them.

    Only the distinct vote combinations (at most `3 ** len(labellers)`) and the sample's features are
    collected to the driver. Sampling is hash-based, so reruns are deterministic. Empty input gives a
    model that scores 0.5 for any text that contains words.
    """
    texts = select_id_and_text(docs)
    vote_patterns = (
        map_slices(
            texts.select("text"),
            partial(_compute_batch_votes, labellers),
            "votes binary",
        )
        .groupBy("votes")
        .count()
    )
    vote_patterns = vote_patterns.toArrow().sort_by("votes")
    counts = vote_patterns["count"].to_numpy()
    accuracies = estimate_accuracies(
        _deserialize_votes(vote_patterns["votes"], labellers), counts
    )

    # Sample slightly fewer than `sample_size` rows, so that the limit rarely has to drop any.
    random_value = deterministic_uniform(seed, F.col("doc_id"), F.col("text"))
    sampled_texts = texts.withColumn("draw", random_value).where(
        F.col("draw") < 0.95 * sample_size / max(1, int(counts.sum()))
    )
    schema = "draw double, votes binary, columns array<short>, values array<float>"
    sample = (
        map_slices(sampled_texts, partial(_build_training_examples, labellers), schema)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )

    columns = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    offsets = counts_to_offsets(columns.value_lengths().to_numpy())
    features = _SparseFeatures(
        offsets, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    weights = _fit_weights(
        features, posterior(_deserialize_votes(sample["votes"], labellers), accuracies)
    )
    return QualityModel(
        dict(zip(labellers, accuracies.tolist())), tuple(weights.tolist())
    )


def _compute_batch_votes(
    labellers: Mapping[str, Labeller], batch: pa.RecordBatch
) -> list:
    return [
        _serialize_votes(apply_labellers(compute_signals(batch["text"])[0], labellers))
    ]


def _build_training_examples(
    labellers: Mapping[str, Labeller], batch: pa.RecordBatch
) -> list:
    signals, word_hashes = compute_signals(batch["text"])
    features = _SparseFeatures.of(signals, word_hashes)
    to_list_array = partial(pa.ListArray.from_arrays, features.bounds.astype(np.int32))
    serialized_votes = _serialize_votes(apply_labellers(signals, labellers))
    return [
        batch["draw"],
        serialized_votes,
        to_list_array(features.columns),
        to_list_array(features.values),
    ]


def _serialize_votes(votes: np.ndarray) -> pa.Array:
    return to_binary_array(votes.ravel(), np.arange(0, votes.size + 1, votes.shape[1]))


def _deserialize_votes(
    serialized_votes: pa.ChunkedArray, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    return np.frombuffer(b"".join(serialized_votes.to_pylist()), np.int8).reshape(
        -1, len(labellers)
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `kept` (`score >= threshold`) for each row of `docs`.

    If no `model` is given, one is fitted on `docs`. Texts are never truncated. A text that is null
    or has no words scores 0. Duplicate rows each count in the fit and get the same score, and null
    ids are passed through. Empty input returns no rows.
    """
    score = (model or fit_quality_model(docs)).score(docs.sparkSession)
    return docs.select(doc_id(), score.alias("score")).withColumn(
        "kept", F.col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept. The filter needs no shuffle."""
    return docs.where(
        (model or fit_quality_model(docs)).score(docs.sparkSession) >= threshold
    )
