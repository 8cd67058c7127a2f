"""Calibration of raw classifier scores to probabilities (Platt scaling)."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 1e-6
_TOLERANCE = 1e-9


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps raw scores to probabilities."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Calibration":
        """Fit the curve to the weights of positive and negative examples at each raw score.

        Labels are smoothed with one pseudo-count per class, which keeps the slope finite when
        the classes are separable. Without positive examples, every probability is 0.
        """
        if not positives.sum():
            return cls(0.0, -np.inf)
        weights = positives + negatives
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(coef: np.ndarray) -> float:
            logits = features @ coef
            return (
                weights @ np.logaddexp(0, logits)
                - targets @ logits
                + _RIDGE * coef @ coef / 2
            )

        coef, step = np.zeros(2), np.ones(2)
        while np.abs(step).max() > _TOLERANCE:
            probs = sigmoid(features @ coef)
            gradient = features.T @ (weights * probs - targets) + _RIDGE * coef
            hessian = features.T * (weights * probs * (1 - probs)) @ features
            step = np.linalg.solve(hessian + _RIDGE * np.eye(2), gradient)
            while loss(coef - step) >= loss(coef) and np.abs(step).max() > _TOLERANCE:
                step /= 2
            coef -= step
        return cls(*coef.tolist())
