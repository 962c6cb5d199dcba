"""Single-machine reference implementations of the fitted models."""

import numpy as np
import pandas as pd


def huber_loss(residuals: np.ndarray, threshold: float = 20.0) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(
            abs_residuals <= threshold,
            abs_residuals**2 / 2,
            threshold * (abs_residuals - threshold / 2),
        ).sum()
    )


def minimize_huber_loss(x: np.ndarray, y: np.ndarray, threshold: float = 20.0) -> float:
    """Return the minimum Huber loss of a linear fit, using nested bisection on the two partial derivatives."""

    def find_root(decreasing_fn) -> float:
        low, high = -1e7, 1e7
        for _ in range(70):
            middle = (low + high) / 2
            low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
        return low

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * (x - np.median(x))
        return detrended - find_root(
            lambda intercept: np.clip(
                detrended - intercept, -threshold, threshold
            ).sum()
        )

    best_slope = find_root(
        lambda slope: np.clip(compute_residuals(slope), -threshold, threshold)
        @ (x - np.median(x))
    )
    return huber_loss(compute_residuals(best_slope), threshold)


def fit_two_way_fixed_effects(hourly_df: pd.DataFrame) -> float | None:
    """Return the slope of ``y`` on ``x`` with fixed effects for the date and hour of ``hour_utc``."""
    dummies = [
        pd.get_dummies(factor, dtype=float)
        for factor in (hourly_df.hour_utc.dt.date, hourly_df.hour_utc.dt.hour)
    ]
    design_matrix = np.hstack(dummies)
    xy = hourly_df[["x", "y"]].to_numpy()
    x, y = (xy - design_matrix @ np.linalg.lstsq(design_matrix, xy, rcond=None)[0]).T
    return float(x @ y / (x @ x)) if x @ x >= 1e-6 else None


def fit_ridge(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Fit a ridge regression and return the coefficients followed by the unpenalized intercept."""
    n_rows, n_features = x.shape
    design_matrix = np.block(
        [[x, np.ones((n_rows, 1))], [np.eye(n_features), np.zeros((n_features, 1))]]
    )
    return np.linalg.lstsq(
        design_matrix, np.append(y, np.zeros(n_features)), rcond=None
    )[0].tolist()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
