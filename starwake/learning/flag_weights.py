"""Logistic regression weights for the keyword flags, for comparison with the hand-tuned weights.

The flags are binary, so any training set reduces to counts for at most 2**8 flag combinations.
Spark aggregates these counts in one pass, and the exact optimum is computed from them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.classify import FLAGS
from starwake.sources.datasets import create_small_df

CATEGORIES = ("DE", "AI")
FEATURES = (*FLAGS, "intercept")
_SCHEMA = (
    "category STRING, feature STRING, weight DOUBLE, examples BIGINT, positives BIGINT"
)


def fit_flag_weights(examples_df: DataFrame) -> DataFrame:
    """Fit one L2-regularized logistic regression per category on the flag and verdict columns."""
    counts_df = examples_df.groupBy(*FLAGS).agg(
        F.count("*"),
        *[F.count_if(F.col("verdict") == category) for category in CATEGORIES],
    )
    patterns = np.array(counts_df.collect(), dtype=np.int64).reshape(
        -1, len(counts_df.columns)
    )
    design = np.column_stack(
        [patterns[:, : len(FLAGS)], np.ones(len(patterns), np.int64)]
    )
    trials, *positives = patterns[:, len(FLAGS) :].T

    rows = []
    for category, successes in zip(CATEGORIES, positives):
        columns = (
            _fit_logistic_newton(design, trials, successes),
            trials @ design,
            successes @ design,
        )
        rows += [
            (category, *row) for row in zip(FEATURES, *(c.tolist() for c in columns))
        ]
    return create_small_df(examples_df.sparkSession, rows, _SCHEMA)


def _fit_logistic_newton(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus an L2 penalty of ||w||^2 / 2 using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        pos_loss = successes @ np.logaddexp(0, -logits)
        return (
            pos_loss
            + (trials - successes) @ np.logaddexp(0, logits)
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probs - successes) + weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) >= compute_loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return weights
        weights -= step
