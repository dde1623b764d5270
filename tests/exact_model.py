"""Single-node reference relief model, solved with Newton's method to validate the Spark fit."""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from plaintscope.functions.text import MISSING_MARKERS
from plaintscope.model.labels import FEATURES, LABEL

INTERCEPT = ("intercept", None)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2)


def log_loss(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean log loss, using the natural logarithm."""
    return float(
        -np.log(
            np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
        ).mean()
    )


class ReferenceModel:
    """Logistic regression with mode imputation and one-hot encoding, fitted on labelled dict rows.

    Each row represents ``copies`` complaints.
    """

    def __init__(self, rows: Sequence[dict], c: float = 1.0, copies: int = 1):
        self.c = c * copies
        self.modes = {}
        self.slots = {}
        self.names = [INTERCEPT]
        for column in FEATURES:
            counts = Counter(row[column] for row in rows)
            null_count = counts.pop(None, 0)
            if counts:
                self.modes[column] = min(
                    counts, key=lambda value: (-counts[value], value)
                )
                counts[self.modes[column]] += null_count
            for value, count in counts.items():
                name = (column, value if count * copies >= 20 else None)
                if name not in self.names:
                    self.names.append(name)
                self.slots[column, value] = self.names.index(name)

        self.design = self.encode(rows)
        self.labels = np.array([row[LABEL] for row in rows])
        self.weights = len(rows) / (2 * np.bincount(self.labels)[self.labels])
        self.optimum = self._solve()

    def encode(self, rows: Sequence[dict]) -> np.ndarray:
        """One-hot encode rows into a design matrix with one column per entry in ``names``."""
        design = np.zeros((len(rows), len(self.names)))
        design[:, 0] = 1
        for index, row in enumerate(rows):
            for column, mode in self.modes.items():
                value = mode if row[column] in (None, *MISSING_MARKERS) else row[column]
                if (column, value) in self.slots:
                    design[index, self.slots[column, value]] = 1
        return design

    def _solve(self) -> np.ndarray:
        penalty = np.diag([0.0] + [1.0] * (len(self.names) - 1))
        beta = np.zeros(len(self.names))
        for _ in range(50):
            probs = 1 / (1 + np.exp(-self.design @ beta))
            residuals = self.c * self.weights * (probs - self.labels)
            gradient = self.design.T @ residuals + penalty @ beta
            curvature = self.c * self.weights * probs * (1 - probs)
            step = np.linalg.solve(
                (self.design.T * curvature) @ self.design + penalty, gradient
            )
            beta -= step
            if np.abs(step).max() < 1e-9:
                return beta
        raise AssertionError("Newton's method did not converge")

    def objective(self, beta: np.ndarray) -> float:
        """Return ``c`` times the weighted log loss plus the L2 penalty (intercept excluded)."""
        margins = self.design @ beta
        losses = np.logaddexp(0, margins) - self.labels * margins
        return float(self.c * self.weights @ losses + beta[1:] @ beta[1:] / 2)

    def excess(self, coefficients: dict[tuple, float]) -> float:
        """Return the relative gap between the objective at ``coefficients`` and its minimum."""
        beta = np.array([coefficients[name] for name in self.names])
        return self.objective(beta) / self.objective(self.optimum) - 1

    def probabilities(self, rows: Sequence[dict]) -> np.ndarray:
        """Predict each row's probability of relief using the optimal coefficients."""
        return 1 / (1 + np.exp(-self.encode(rows) @ self.optimum))
