"""Tests for boosted trees and for the quality classifier on held-out labels."""

import numpy as np
import pytest

from rowferry.llm import queries
from rowferry.llm.boosting import BoostingConfig, fit_boosted_trees
from rowferry.llm.quality_model import score_quality, train_quality_model
from tests.llm.corpora import generate_prose, with_edge_case_rows
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"
# Every third text is uppercased to serve as a synthetic low-quality example.
ROWS = [
    (n, generate_prose(n, 60) if n % 3 else generate_prose(n, 60).upper())
    for n in range(90)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(60)]


@pytest.fixture(scope="module")
def ring():
    """Return points, their ring-membership labels, and trees fitted to the first 4,000."""
    points = np.random.default_rng(0).normal(size=(5000, 3))
    in_ring = np.abs(np.hypot(points[:, 0], points[:, 1]) - 1.2) < 0.5
    return (
        points,
        in_ring,
        fit_boosted_trees(points[:4000], in_ring[:4000].astype(float)),
    )


def test_trees_learn_nonlinear_decision_boundary(ring):
    points, in_ring, forest = ring
    assert np.mean((forest.probability(points[4000:]) > 0.5) == in_ring[4000:]) > 0.95


def test_numpy_predictions_match_spark_expression(frame, ring):
    points, _, forest = ring
    df = frame(map(tuple, points[:200].tolist()), "x double, y double, z double")
    spark_scores = [
        score for (score,) in df.select(forest.as_column(df.columns)).collect()
    ]
    assert spark_scores == pytest.approx(forest.probability(points[:200]))


def test_constant_features_predict_positive_class_rate():
    forest = fit_boosted_trees(
        np.zeros((100, 2)), (np.arange(100) < 80) * 1.0, BoostingConfig(depth=2)
    )
    assert forest.probability(np.array([[0.0, 9.0]])) == pytest.approx([0.8], abs=0.01)


def test_scores_every_row_despite_duplicate_null_and_unmatched_labels(corpus):
    # The duplicated ID must be a high-quality one so that neither of its texts is mislabelled.
    rows = with_edge_case_rows(ROWS[1:])
    labels = corpus(
        [*LABEL_ROWS, *LABEL_ROWS[:9], (70, None), (None, 0), (777, 0)], LABELS_SCHEMA
    )
    scored = score_quality(
        corpus(rows), train_quality_model(corpus(rows), labels)
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert all((scores[n] > 0.7) == (n % 3 > 0) for n in range(60, 90))
    assert scores[1000] == scores[1001]


def test_scores_default_to_one_half_without_labels(corpus):
    model = train_quality_model(corpus(ROWS), corpus([], LABELS_SCHEMA))
    assert {row.score for row in score_quality(corpus(ROWS), model).collect()} == {0.5}


def test_training_sample_is_bounded_and_independent_of_row_order(corpus):
    positive_labels = corpus([(n, 1) for n in range(90)], LABELS_SCHEMA)
    assert train_quality_model(
        corpus(ROWS), positive_labels, max_rows=20
    ).bias == pytest.approx(np.log(21))
    labels = corpus(LABEL_ROWS, LABELS_SCHEMA)
    forward_model, reversed_model = (
        train_quality_model(corpus(rows), labels, 30) for rows in (ROWS, ROWS[::-1])
    )
    assert np.array_equal(forward_model.leaf, reversed_model.leaf)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = (
        queries.quality_classifier(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = [row.predicted == row.quality for row in scored.collect()]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
