"""Tests for the label model on simulated votes and the quality classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from stallbook.llm import quality
from stallbook.llm.quality import (
    QualityModel,
    estimate_accuracies,
    fit_quality_model,
    posterior,
    score_quality,
)
from stallbook.llm.queries import read_table
from tests.llm.texts import make_documents, edge_case_documents, generate_prose, words
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def model(spark, samples) -> QualityModel:
    return fit_quality_model(read_table(spark, f"{samples}/sf0.01"))


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.55, 0.55, 0.3])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(
        rng.random((50_000, 6)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 6)) < 0.7)

    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert ((posterior(votes, estimated) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) > 0) == is_good
    ).mean() + 0.1


def test_held_out_accuracy(spark, samples, model):
    docs, labels = (
        read_table(spark, f"{samples}/sf0.1", name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs.where("doc_id >= 1000"), model).join(
        labels, "doc_id"
    )
    keep_rates = dict(
        collect_sorted(
            scored_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_rejects_low_quality_text_and_keeps_prose_of_any_length(spark, model):
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in words(1, 80)),
        " | ".join(words(2, 80)),
        " ".join(f"{word}###" for word in words(3, 80)),
        "buy " * 200,
    ]
    clean_texts = [generate_prose(count, count) for count in (5, 20, 100, 5000)]
    actual = collect_sorted(
        score_quality(
            make_documents(spark, enumerate(low_quality_texts + clean_texts)), model
        ),
        "doc_id",
        "kept",
    )
    assert [is_kept for _, is_kept in actual] == [False] * 4 + [True] * 4


def test_clean_corpus_is_fully_retained_and_training_sample_is_bounded(
    spark, monkeypatch
):
    sample_sizes = []
    fit_weights = quality._fit_weights

    def fit_weights_spy(features, targets):
        sample_sizes.append(len(targets))
        return fit_weights(features, targets)

    monkeypatch.setattr(quality, "_fit_weights", fit_weights_spy)
    docs = make_documents(spark, {i: generate_prose(i, 5 + i) for i in range(300)})
    fitted_model = fit_quality_model(docs, sample_size=50)
    assert fitted_model == fit_quality_model(docs.repartition(3), sample_size=50)
    assert 25 < sample_sizes[0] <= 50
    assert set(collect_sorted(score_quality(docs, fitted_model), "kept")) == {(True,)}


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert QualityModel.load(spark, f"{tmp_path}/model.json") == model


def test_handles_edge_case_rows_and_empty_input(spark):
    scored_df = score_quality(edge_case_documents(spark))
    actual = collect_sorted(scored_df.where("NOT doc_id <=> -8"))
    assert [doc_id for doc_id, _, is_kept in actual if is_kept] == [None, 4, 5, 6, 7, 7]
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[5] == scores[6] == scores[None]
    )
    assert score_quality(make_documents(spark, [])).count() == 0
