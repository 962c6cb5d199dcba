"""Turning a classifier's raw margins into probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 1e-6
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A straight line from margins to the log odds of label 1."""

    slope: float
    intercept: float

    def log_odds(self, margin):
        """The log odds of a number, a numpy array or a column of margins."""
        return margin * self.slope + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probability that has these log odds."""
    return np.exp(-np.logaddexp(0, -log_odds))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit the line to margins of examples that the classifier has not seen. No examples give even odds.

    Labels are pulled off 0 and 1 by one imagined counter-example each, so that the line stays
    finite when the classes are separable or one is missing.
    """
    if not len(margins):
        return Calibration(0.0, 0.0)
    labels = labels.astype(bool)
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    weights = np.ones(len(margins)) if weights is None else weights / weights.mean()
    centre = margins.mean()
    scale = max(margins.std(), 1e-3)
    design = np.column_stack([(margins - centre) / scale, np.ones(len(margins))])

    def loss(line: np.ndarray) -> float:
        log_odds = design @ line
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE * line @ line / 2
        )

    line, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > _TOLERANCE:
        fitted = sigmoid(design @ line)
        gradient = design.T @ (weights * (fitted - targets)) + _RIDGE * line
        step = np.linalg.solve(
            design.T * (weights * fitted * (1 - fitted)) @ design + _RIDGE * np.eye(2),
            gradient,
        )
        while loss(line - step) >= loss(line) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        line -= step
    return Calibration(
        float(line[0] / scale), float(line[1] - line[0] * centre / scale)
    )
