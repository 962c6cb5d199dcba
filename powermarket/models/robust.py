"""Huber regression of price on renewable share, for all countries at once.

Each iteration evaluates a few candidate fits per country in a single aggregation. The best fit is
used to generate the next candidates. Countries that have converged are excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    try_divide,
    when,
)

from powermarket.functions.columns import struct_of
from powermarket.functions.frames import union_by_name
from powermarket.operators.renewables import drop_missing_price_or_share
from powermarket.sources.scratch import create_application_scratch, temporary_scratch

# Weight of the outliers in the Hessian. At 1 the step is reweighted least squares, which always reduces
# the loss; near 0 it is a Newton step, which reaches the optimum once the outliers are identified.
_DAMPING_FACTORS = (1.0, 0.2, 0.03, 3e-3, 1e-4, 1e-7)

_RELATIVE_TOLERANCE = 1e-11
_MAX_PASSES = 200


def fit_robust_share_effect(market: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Fit a Huber regression for each country with at least three distinct shares.

    The loss is half the squared residual up to ``threshold`` and linear beyond it, so that price spikes
    do not dominate the fit.
    """
    spark = market.sparkSession
    observations = drop_missing_price_or_share(market).select(
        "country",
        col("renewable_share_pct").alias("x"),
        col("price_eur_mwh").alias("y"),
    )
    app_scratch = create_application_scratch(spark)
    aggregates = _huber_aggregates(threshold)
    candidate_columns = _propose_candidates()
    converged_fits = []
    with temporary_scratch(spark) as temp_scratch:
        observations = temp_scratch.keep(observations)
        active_fits = app_scratch.keep(_fit_least_squares(observations))
        for _ in range(_MAX_PASSES):
            best_fits = app_scratch.keep(
                _select_best_candidates(
                    observations, active_fits, aggregates
                ).withColumns(candidate_columns)
            )
            converged_fits.append(best_fits.filter("is_converged"))
            active_fits = best_fits.filter("NOT is_converged")
            if active_fits.isEmpty():
                return union_by_name(converged_fits).select(
                    "country", "n", "slope", "intercept", "loss"
                )
    raise RuntimeError(f"the robust fit did not converge in {_MAX_PASSES} passes")


def _fit_least_squares(observations: DataFrame) -> DataFrame:
    """Fit ordinary least squares as the initial candidate for each eligible country."""
    ols_fit = struct_of(intercept=regr_intercept("y", "x"), slope=regr_slope("y", "x"))
    fitted = observations.groupBy("country").agg(
        array(ols_fit).alias("candidates"), count_distinct("x").alias("n_shares")
    )
    return fitted.filter(col("n_shares") >= 3).withColumn("loss", lit(float("inf")))


def _select_best_candidates(
    observations: DataFrame, active_fits: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Return the lowest-loss candidate and its ``aggregates`` for each country in ``active_fits``."""
    candidates = active_fits.select(
        "country", col("loss").alias("previous_loss"), inline("candidates")
    )
    evaluated = (
        observations.join(candidates, "country")
        .withColumn("error", col("y") - col("intercept") - col("slope") * col("x"))
        .groupBy(candidates.columns)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    best = F.min(struct(*aggregates, "intercept", "slope", "previous_loss"))
    return (
        evaluated.groupBy("country").agg(best.alias("best")).select("country", "best.*")
    )


def _huber_aggregates(threshold: float) -> dict[str, Column]:
    """Build aggregates for the Huber loss and the moments of x that form its gradient and Hessian."""
    x, residual = col("x"), col("error")
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    aggregates = {
        "loss": F.sum(
            when(is_inlier, abs_residual * abs_residual / 2).otherwise(
                (abs_residual - threshold / 2) * threshold
            )
        ),
        "n": count("*"),
        "pull_0": F.sum(clipped_residual),
        "pull_1": F.sum(clipped_residual * x),
    }
    weights = {
        "inlier": is_inlier.cast("double"),
        "outlier": when(is_inlier, 0.0).otherwise(threshold / abs_residual),
    }
    for name, weight in weights.items():
        aggregates |= {
            f"{name}_0": F.sum(weight),
            f"{name}_1": F.sum(weight * x),
            f"{name}_2": F.sum(weight * x * x),
        }
    return aggregates


def _propose_candidates() -> dict[str, Column]:
    """Build the next candidates and a convergence flag, set when no step is expected to reduce the loss materially."""
    neg_grad_intercept = col("pull_0")
    neg_grad_slope = col("pull_1")
    loss = col("loss")

    def compute_step(damping: Column) -> Column:
        """Solve the 2x2 system ``damped Hessian @ step = -gradient`` using Cramer's rule."""
        m0, m1, m2 = (
            col(f"inlier_{power}") + col(f"outlier_{power}") * damping
            for power in range(3)
        )
        determinant = m0 * m2 - m1 * m1
        return struct_of(
            intercept=try_divide(
                m2 * neg_grad_intercept - m1 * neg_grad_slope, determinant
            ),
            slope=try_divide(
                m0 * neg_grad_slope - m1 * neg_grad_intercept, determinant
            ),
        )

    def apply_step(step: Column) -> Column:
        return struct_of(
            intercept=col("intercept") + step.intercept, slope=col("slope") + step.slope
        )

    steps = F.filter(
        transform(lit(list(_DAMPING_FACTORS)), compute_step),
        lambda step: step.slope.isNotNull(),
    )
    expected_decrease = array_max(
        transform(
            steps,
            lambda step: F.abs(
                step.intercept * neg_grad_intercept + step.slope * neg_grad_slope
            ),
        )
    )
    can_improve = (expected_decrease > (loss + 1) * _RELATIVE_TOLERANCE) & (
        loss < col("previous_loss")
    )
    return {
        "candidates": array_distinct(transform(steps, apply_step)),
        "is_converged": ~coalesce(can_improve, lit(False)),
    }
