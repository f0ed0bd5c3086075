"""Probability calibration for classifier scores."""

from typing import NamedTuple

import numpy as np


class Sigmoid(NamedTuple):
    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    @classmethod
    def fit(cls, positives: np.ndarray, negatives: np.ndarray) -> "Sigmoid":
        """Fit Platt scaling on held-out scores.

        Label smoothing prevents divergence when the classes are separable.
        """
        counts = [len(positives), len(negatives)]
        targets = np.repeat([1 - 1 / (counts[0] + 2), 1 / (counts[1] + 2)], counts)
        inputs = np.column_stack(
            [np.concatenate([positives, negatives]), np.ones(len(targets))]
        )

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return float(np.sum(np.logaddexp(0, logits) - targets * logits))

        weights, step = np.zeros(2), np.ones(2)
        while np.abs(step).max() > 1e-7:
            predicted = cls(*weights)(inputs[:, 0])
            hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-9 * np.eye(
                2
            )
            step = np.linalg.solve(hessian, inputs.T @ (targets - predicted))
            while np.abs(step).max() > 1e-7 and loss(weights + step) >= loss(weights):
                step /= 2
            weights += step
        return cls(*map(float, weights))
