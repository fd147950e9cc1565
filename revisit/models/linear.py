"""L2-regularised logistic regression by Newton's method.

With a few dozen features the Hessian is tiny, and reaching the exact minimum takes under ten passes over
the data, whereas MLlib's quasi-Newton solver needs over a hundred for the same precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions.numbers import probability
from revisit.functions.sequences import feature_vector
from revisit.functions.text import quoted
from revisit.models.arrays import cross_entropy, matrix, sigmoid, vector
from revisit.models.blocks import RowBlocks


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Single-class data has no optimum, so ``intercept`` is None and ``only_label`` is predicted."""

    weights: dict[str, float]
    intercept: float | None
    converged: bool
    passes: int = 0
    only_label: float | None = None

    def probability(self) -> Column:
        """Return the probability of label 1 given the feature columns, or null if there was no training data."""
        if self.intercept is None:
            return F.lit(self.only_label).cast("double")
        terms = [
            f"{weight!r}D * {quoted(name)}" for name, weight in self.weights.items()
        ]
        return probability(" + ".join([f"{self.intercept!r}D", *terms]))


def _build_design_matrix(chunk: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.column_stack(
        [matrix(chunk["inputs"], width), np.ones(len(chunk))]
    ), vector(chunk["label"])


def _loss_and_derivatives(
    block: tuple[np.ndarray, np.ndarray], coefficients: np.ndarray
) -> tuple:
    design, labels = block
    log_odds = design @ coefficients
    probs = sigmoid(log_odds)
    hessian = (design.T * (probs * (1 - probs))) @ design
    return cross_entropy(log_odds, labels).sum(), design.T @ (probs - labels), hessian


def fit_logistic(
    df: DataFrame,
    feature_names: Sequence[str],
    key: str,
    penalty: float,
    max_passes: int = 50,
    tolerance: float = 1e-11,
) -> LogisticModel:
    """Minimise the mean log loss on ``label`` plus ``penalty`` times the squared weights, excluding the intercept."""
    row_count, positive_rate = df.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0, 1):
        return LogisticModel(
            dict.fromkeys(feature_names, 0.0),
            None,
            converged=False,
            only_label=positive_rate,
        )

    ridge = np.append(np.full(len(feature_names), 2 * penalty), 0)
    coefficients = candidate = np.append(
        np.zeros(len(feature_names)), math.log(positive_rate / (1 - positive_rate))
    )
    best_objective = math.inf
    converged = False
    passes = 0
    training_df = df.select(key, "label", feature_vector(feature_names).alias("inputs"))
    with RowBlocks(
        training_df,
        row_count,
        key,
        partial(_build_design_matrix, width=len(feature_names)),
    ) as blocks:
        while not converged and passes < max_passes:
            loss, gradient, hessian = blocks.total(
                partial(_loss_and_derivatives, coefficients=candidate)
            )
            passes += 1
            objective = loss / row_count + ridge @ candidate**2 / 2
            if objective > best_objective + tolerance:
                candidate = (coefficients + candidate) / 2
                continue
            coefficients, best_objective = candidate, objective
            gradient = gradient / row_count + ridge * coefficients
            converged = bool(np.abs(gradient).max() < tolerance)
            candidate = coefficients - np.linalg.solve(
                hessian / row_count + np.diag(ridge), gradient
            )
    *weights, intercept = coefficients.tolist()
    return LogisticModel(
        dict(zip(feature_names, weights)), intercept, converged, passes
    )
