"""Tests comparing sharded regression with dense NumPy solutions on random data."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from leadflow.operators import wide_regression
from leadflow.operators.wide_regression import (
    Objective,
    fit_margins,
    logistic_loss,
    squared_loss,
)
from tests.support import collect_sorted_tuples

ROWS = 600
LEARNT = 450
COMPANIES = 60
PENALTY = 3.0

# One dense vector of this width would take 8 GB.
NUM_FEATURES = 2**30


@pytest.fixture
def design(monkeypatch):
    """Return a binary design matrix with an intercept, a one-hot encoded company and 30 other features.

    One company is a hot key, and another never appears in the training set.
    """
    monkeypatch.setattr(wide_regression, "COMMON_SLOTS", 40)
    rng = np.random.default_rng(5)
    companies = rng.integers(0, COMPANIES - 1, ROWS) * (rng.random(ROWS) < 0.7)
    companies[-1] = COMPANIES - 1
    return np.column_stack(
        [np.ones(ROWS), np.eye(COMPANIES)[companies], rng.random((ROWS, 30)) < 0.2]
    )


def fit(spark, design, labels, objective, most_steps=100):
    def make_example(row_id, indicators, label):
        features = SparseVector(
            NUM_FEATURES, dict.fromkeys(np.flatnonzero(indicators) * 1_000_003, 1.0)
        )
        return row_id, int(indicators.argmax()) or None, features, float(label)

    examples = list(map(make_example, range(ROWS), design[:, 1:], labels))
    examples = spark.createDataFrame(
        examples, ["serial", "company", "features", "label"]
    )
    train_df = examples.filter(examples.serial < LEARNT)
    test_df = examples.filter(examples.serial >= LEARNT)
    predictions_df, steps = fit_margins(
        train_df,
        test_df,
        objective,
        alike="company",
        tolerance=1e-5,
        most_steps=most_steps,
    )
    return [
        margin
        for _, margin in collect_sorted_tuples(predictions_df, "serial", "margin")
    ], steps


def penalty_matrix(design):
    return np.diag([0] + [PENALTY] * (design.shape[1] - 1))


def test_ridge_margins_match_dense_solution(spark, design):
    rng = np.random.default_rng(6)
    labels = design @ rng.normal(0, 5, design.shape[1]) + rng.normal(50, 5, ROWS)
    x_train = design[:LEARNT]
    weights = np.linalg.solve(
        x_train.T @ x_train + penalty_matrix(design), x_train.T @ labels[:LEARNT]
    )
    margins, steps = fit(
        spark, design, labels, Objective(squared_loss, PENALTY, start=40.0)
    )
    assert margins == pytest.approx(design[LEARNT:] @ weights, abs=1e-4)
    assert wide_regression.STEPS_PER_SAVE < steps < 100


def test_logistic_margins_match_dense_solution_when_early_steps_overshoot(
    spark, design
):
    rng = np.random.default_rng(7)
    labels = design @ rng.normal(0, 1, design.shape[1]) + rng.logistic(size=ROWS) > 0
    x_train = design[:LEARNT]
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (
            x_train.T @ (probs - labels[:LEARNT]) + penalty_matrix(design) @ weights
        )
        weights -= np.linalg.solve(
            x_train.T * (probs * (1 - probs)) @ x_train + penalty_matrix(design),
            gradient,
        )
    # This far from the optimum the loss is nearly linear, so a full step overshoots badly.
    margins, steps = fit(
        spark, design, labels, Objective(logistic_loss, PENALTY, start=-4.0)
    )
    assert margins == pytest.approx(design[LEARNT:] @ weights, abs=1e-3) and steps < 100


def test_unconverged_fit_reports_max_steps(spark, design):
    _, steps = fit(
        spark,
        design,
        design.sum(1),
        Objective(squared_loss, PENALTY, start=0.0),
        most_steps=2,
    )
    assert steps == 2
