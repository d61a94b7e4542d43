"""Tests for the positive-unlabelled quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import zlib
from unittest import mock

import numpy as np
import pytest

from partcast.llm import queries
from partcast.llm.quality_classifier import N_FEATURES, fit_quality_model, score_quality
from tests.building import table
from tests.llm.corpus import documents, junk, make_edge_case_documents, prose


def test_held_out_accuracy(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir)
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(correct) >= 0.85 * len(correct) > 0


def test_recovers_class_prior_when_most_documents_are_low_quality(spark):
    texts = [prose(i) if i < 400 else junk(i) for i in range(1000)]
    rows = score_quality(
        documents(spark, texts), spark.range(200).toDF("doc_id")
    ).collect()
    assert rows[0].class_prior == pytest.approx(0.4, abs=0.05)
    assert sum((row.score >= 0.7) == (row.doc_id < 400) for row in rows) >= 980


def test_fitted_risk_is_no_worse_than_random_search(spark):
    rng = np.random.default_rng(1)
    prior = 0.5
    ridge = 0.01
    features = rng.normal(size=(400, N_FEATURES)).astype(np.float32)
    features[:200, :3] += 1
    features[:, -1] = 1

    def risk(weights: np.ndarray) -> float:
        neg_loss, pos_loss = (
            np.log1p(np.exp(sign * features @ weights)) for sign in (1, -1)
        )
        neg_risk = max(0, neg_loss.mean() - prior * neg_loss[:80].mean())
        return prior * pos_loss[:80].mean() + neg_risk + ridge * weights @ weights / 2

    baseline = np.zeros(N_FEATURES)
    for step_size in np.geomspace(0.1, 0.001, 5000):
        baseline = min(
            baseline, baseline + rng.normal(0, step_size, N_FEATURES), key=risk
        )
    rows = [(vector, i < 80) for i, vector in enumerate(features.tolist())]
    examples = table(spark, rows, "features array<float>, is_trusted boolean").coalesce(
        1
    )
    fitted = np.array(fit_quality_model(examples, prior, ridge).weights)
    assert risk(fitted) <= risk(baseline) + 1e-4 < risk(np.zeros(N_FEATURES))


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    with mock.patch.object(queries, "score_quality") as mock_score:
        queries.quality_scores(spark, medium_dir)
    trusted = {row.doc_id for row in mock_score.call_args.args[1].collect()}
    positives = (
        queries.read_table(spark, medium_dir, "labels").filter("quality = 1").collect()
    )
    assert trusted == {
        row.doc_id for row in positives if zlib.crc32(b"%d" % row.doc_id) % 4 != 2
    }


def test_handles_edge_cases_and_empty_training_data(spark):
    docs = make_edge_case_documents(spark)
    trusted = table(spark, [(9,), (100,), (100,), (None,), (555,)], "doc_id long")
    rows = score_quality(docs, trusted, class_prior=0.5, ridge=0.05).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[0] == scores[1] and scores[6] < scores[9]
    assert {row.score for row in score_quality(docs, trusted.limit(0)).collect()} == {
        0.5
    }
    assert score_quality(docs.limit(0), trusted).collect() == []
