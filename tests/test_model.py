"""Scaling, splits, the SVM recipe, saved models and metrics.

All booking lines, airports, flights and prediction lines here are made up for
the tests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

FEATS = ("a", "b", "c")


def numpy_svm(x, labels, iterations=100, reg=1.0, step=1.0):
    """Brute-force statement of the training recipe."""
    y = np.where(labels == 1.0, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        hinge = y * (x @ w) < 1.0
        grad = np.where(hinge[:, None], y[:, None] * x, 0.0).mean(axis=0)
        rate = step / np.sqrt(t)
        w = w * (1 - rate * reg) + rate * grad
    return w


def sample(seed=7, n=120):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    labels = (x @ np.array([1.5, -2.0, 0.3]) + rng.normal(scale=0.5, size=n) > 0).astype(float)
    return x, labels


PREDICTION_LINES = [  # made-up scoring output lines for the test
    "Flight Number 80, from ORD, destination = LGA:prediction for delay= 1.0, actual delay=1.0",
    "Flight Number 81, from ORD, destination = LGA:prediction for delay= 1.0, actual delay=0.0",
    "Flight Number 82, from SFO, destination = LGA:prediction for delay= 0.0, actual delay=0.0",
    "Flight Number 83, from SFO, destination = LGA:prediction for delay= 0.0, actual delay=1.0",
    "Flight Number 84, from SFO, destination = LGA:prediction for delay= 0.0, actual del",
    "",
    "Flight Number x, from SFO, destination = LGA:prediction for delay= 0.0, actual delay=1.0",
]


def test_saved_model_is_found_below_the_shared_folder(spark, small_dir, monkeypatch):
    from contrail.plans import delay_model as dm
    path = dm.trained_model_path(spark, small_dir)

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(dm, "train_random_split_model", no_training)
    assert dm.trained_model_path(spark, small_dir) == path
    assert not path.removeprefix("file:").startswith(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
