"""Impute the renewable share for hours that have a price but no generation data.

Generation tends to be missing for whole days, so an hour's features never use shares from the same
day. This also applies in training, so that the features match those available at inference time.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    lit,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from powermarket.functions import exact, utc
from powermarket.functions.columns import clamp
from powermarket.models import linear
from powermarket.operators import timeline
from powermarket.sources.scratch import create_application_scratch

NEIGHBOUR_WINDOW_DAYS = 7

# Exponential decay time constant: an adjacent day's weight falls to 1/e after this many hours.
_DECAY_HOURS = 14


def impute_shares(resampled_market: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Estimate the share for priced hours that lack one, and for held-out validation hours.

    Days of the month divisible by ``hold_out_every`` are held out. ``baseline_share`` is the country's
    mean over its training hours. Countries with no training hours are excluded.
    """
    scratch = create_application_scratch(resampled_market.sparkSession)
    is_held_out = dayofmonth(utc.date("hour_utc")) % hold_out_every == 0
    hourly_df = scratch.keep(
        resampled_market.filter(col("price_eur_mwh").isNotNull()).select(
            "country",
            "hour_utc",
            col("price_eur_mwh").alias("price"),
            col("renewable_share_pct").alias("actual_share"),
            when(~is_held_out, col("renewable_share_pct")).alias("share"),
        )
    )
    features = _feature_columns()
    features_df = _with_neighbour_features(
        hourly_df.join(_compute_country_stats(hourly_df), "country")
    ).withColumns(features)
    output_columns = ["country", "hour_utc", "actual_share", "baseline_share"]
    dataset = scratch.keep(
        features_df.select(*output_columns, "share", "usual_share", *features)
    )

    usual_share = col("usual_share")
    has_share = col("share").isNotNull()
    estimate = usual_share + linear.fit_median_regression(
        dataset.filter(has_share), list(features), col("share") - usual_share
    )
    return dataset.filter(~has_share).select(
        *output_columns, clamp(estimate, 0.0, 100.0).alias("estimated_share")
    )


def _compute_country_stats(hourly_df: DataFrame) -> DataFrame:
    """Compute each country's training means and its share-to-price ratio of standard deviations."""
    share_per_euro = stddev_pop(clamp(col("share"), 0.0, 100.0)) / (
        stddev_pop("price") + 1
    )
    return (
        hourly_df.filter(col("share").isNotNull())
        .groupBy("country")
        .agg(
            exact.mean("share").alias("baseline_share"),
            avg("price").alias("baseline_price"),
            share_per_euro.alias("share_per_euro"),
        )
    )


def _with_neighbour_features(hourly_df: DataFrame) -> DataFrame:
    """Add same-hour rolling means and the deviations at the boundaries with the adjacent days.

    For the share, the price and the weekend flag, ``usual_x`` is the mean at the same hour on nearby
    days. ``x_before`` and ``x_after`` are the deviations of the previous day's last known hour and the
    next day's first known hour from the mean of ``usual_x`` around midnight.
    """
    has_share = col("share").isNotNull()
    day = utc.to_epoch_day("hour_utc")
    fallbacks = {
        "share": col("baseline_share"),
        "price": col("baseline_price"),
        "weekend": lit(2 / 7),
    }

    def add_same_hour_means(df: DataFrame, day_window: WindowSpec) -> DataFrame:
        windows = day_window.rangeBetween(
            -NEIGHBOUR_WINDOW_DAYS, -1
        ), day_window.rangeBetween(1, NEIGHBOUR_WINDOW_DAYS)
        n_known = sum(count("share").over(window) for window in windows)
        means = {}
        for name, fallback in fallbacks.items():
            value = when(has_share, col(name))
            total = sum(
                coalesce(F.sum(value).over(window), lit(0.0)) for window in windows
            )
            means[f"usual_{name}"] = coalesce(try_divide(total, n_known), fallback)
        return df.withColumns(means)

    def add_adjacent_day_features(df: DataFrame, day_window: WindowSpec) -> DataFrame:
        previous_day, current_day, next_day = (
            day_window.rangeBetween(offset, offset) for offset in (-1, 0, 1)
        )
        known_hour = when(has_share, col("hour"))
        columns = {
            "hour_before": F.max(known_hour).over(previous_day),
            "hour_after": F.min(known_hour).over(next_day),
        }
        for name in fallbacks:
            midnight_mean = avg(
                when(col("hour").isin(0, 1, 22, 23), col(f"usual_{name}"))
            ).over(current_day)
            columns[f"{name}_before"] = (
                max_by(name, known_hour).over(previous_day) - midnight_mean
            )
            columns[f"{name}_after"] = (
                min_by(name, known_hour).over(next_day) - midnight_mean
            )
        columns["price_today"] = avg(col("price") - col("usual_price")).over(
            current_day
        )
        return df.withColumns(columns)

    weekend = utc.is_weekend(utc.date("hour_utc")).cast("double")
    df = hourly_df.withColumns(
        {"hour": utc.hour_of_day("hour_utc"), "weekend": weekend}
    )
    df = timeline.apply_blocked_window(
        df,
        ["country", "hour"],
        day,
        add_same_hour_means,
        NEIGHBOUR_WINDOW_DAYS,
        NEIGHBOUR_WINDOW_DAYS,
    )
    return timeline.apply_blocked_window(
        df, ["country"], day, add_adjacent_day_features, 1, 1
    )


def _feature_columns() -> dict[str, Column]:
    """Build the price, weekend and adjacent-day features that predict the deviation from ``usual_share``."""
    hour = col("hour")
    gap_hours = {
        "before": hour + 24 - col("hour_before"),
        "after": col("hour_after") + 24 - hour,
    }

    def sum_decayed_deviations(name: str) -> Column:
        decayed = (
            col(f"{name}_{side}") * exp(-hours / _DECAY_HOURS)
            for side, hours in gap_hours.items()
        )
        return sum(coalesce(term, lit(0.0)) for term in decayed)

    def to_share_points(price_delta: Column) -> Column:
        return clamp(price_delta * col("share_per_euro"), -40.0, 40.0)

    return {
        "price_surprise": to_share_points(col("price") - col("usual_price")),
        "day_price_surprise": to_share_points(col("price_today")),
        "weekend_surprise": col("weekend") - col("usual_weekend"),
        "adjacent_share": sum_decayed_deviations("share"),
        "adjacent_price": to_share_points(sum_decayed_deviations("price")),
        "adjacent_weekend": sum_decayed_deviations("weekend"),
    }
