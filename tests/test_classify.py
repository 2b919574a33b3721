"""The classifier: accuracy on unseen vectors, independence of the predicted row, saving and loading."""

from __future__ import annotations

import numpy as np

from pomona.operators.classify import FOLDS, Classifier, classified


def test_unseen_vectors_are_recognised_and_the_classifier_loads_again(spark, scratch):
    rng = np.random.default_rng(6)
    means = np.abs(rng.normal(0, 1, (8, 12)))
    labels = np.minimum(rng.geometric(0.3, 600) - 1, 7)
    x = (means[labels] + rng.normal(0, 0.35, (600, 12))).astype(np.float32)
    rows = [(f"p{i}", f"Class {c}", v) for i, (c, v) in enumerate(zip(labels, x.tolist()))] + [("alone", "only one", x[0].tolist())]
    vectors = spark.createDataFrame(rows, "path string, label string, features array<float>")
    result, every = classified(vectors, 12)
    got = {r.path: (r.label, r.predicted) for r in result.collect()}
    assert len(got) == 601 and np.mean([a == b for a, b in got.values()]) > 0.85
    assert got["alone"][1] != "only one"  # a label that was seen in this row alone cannot be guessed
    every.save(spark, f"{scratch}/model")
    back = Classifier.load(spark, f"{scratch}/model")
    assert back.predict(x) == every.predict(x)


def test_wrong_labels_do_not_leak_into_their_own_prediction(spark):
    """Labels without any relation to the vectors are guessed no better than by chance."""
    rng = np.random.default_rng(7)
    rows = [(f"p{i}", str(rng.integers(0, 4)), rng.normal(0, 1, 40).tolist()) for i in range(400)]
    result, _ = classified(spark.createDataFrame(rows, "path string, label string, features array<float>"), 40)
    assert np.mean([r.label == r.predicted for r in result.collect()]) < 0.35


def test_one_vector_and_none(spark):
    vectors = spark.createDataFrame([("p", "a", [1.0, 2.0])], "path string, label string, features array<float>")
    assert [tuple(r) for r in classified(vectors, 2)[0].collect()] == [("p", "a", "a")] and FOLDS > 1
    assert classified(vectors.limit(0), 2)[0].count() == 0
