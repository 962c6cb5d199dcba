"""Day-ahead forecasts of hourly time series, either backtested on the latest days or produced for the next day.

Features come only from earlier UTC dates or the calendar, and models are never trained on
the hours they predict. This prevents a day's data from leaking into its own forecast.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    exp,
    explode,
    get,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_pop,
)

from powermarket.functions import utc
from powermarket.functions.columns import clamp
from powermarket.functions.frames import union_by_name
from powermarket.models import linear
from powermarket.operators import timeline
from powermarket.sources.scratch import create_application_scratch

LOOKBACK_DAYS = 14

# The test set is the latest 1/N of the distinct days, rounded up.
TEST_SPLIT_DIVISOR = 5

# Exponential decay time constant: the weight of yesterday's close falls to 1/e after this many hours.
_DECAY_HOURS = 8


def forecast_prices(hourly_prices: DataFrame) -> DataFrame:
    """Return the predicted, actual and previous-day price for each test hour."""
    train_df, test_df = _train_test_split(hourly_prices, "price_eur_mwh")
    return test_df.select(
        "country",
        "hour_utc",
        col("actual").alias("actual_price"),
        col("baseline").alias("baseline_price"),
        _fit_value_model(train_df).alias("predicted_price"),
    )


def forecast_shares(hourly_mix: DataFrame) -> DataFrame:
    """Return the predicted, actual and previous-day renewable share for each test hour."""
    train_df, test_df = _train_test_split(hourly_mix, "renewable_share_pct")
    return test_df.select(
        "country",
        "hour_utc",
        col("actual").alias("actual_share"),
        col("baseline").alias("baseline_share"),
        clamp(_fit_value_model(train_df), 0.0, 100.0).alias("predicted_share"),
    )


def forecast_negative_price_risk(hourly_prices: DataFrame) -> DataFrame:
    """Return the predicted probability of a negative price and the actual outcome for each test hour."""
    train_df, test_df = _train_test_split(hourly_prices, "price_eur_mwh")
    return test_df.select(
        "country",
        "hour_utc",
        (col("actual") < 0).alias("is_negative"),
        _fit_risk_model(train_df, _fit_value_model(train_df)).alias("probability"),
    )


def forecast_next_day_prices(hourly_prices: DataFrame) -> DataFrame:
    """Forecast the price and negative-price probability 24 hours after each hour of a country's last priced day.

    Uses the models from :func:`forecast_prices` and :func:`forecast_negative_price_risk`, fitted on all days.
    """
    observed = _select_observed_hours(hourly_prices, "price_eur_mwh")
    examples = _build_examples(
        union_by_name([observed, _build_forecast_hours(observed)])
    )
    train_df = examples.filter(col("actual").isNotNull() & col("baseline").isNotNull())
    predicted_price = _fit_value_model(train_df)
    return examples.filter(col("actual").isNull()).select(
        "country",
        "hour_utc",
        col("baseline").alias("baseline_price"),
        predicted_price.alias("predicted_price"),
        _fit_risk_model(train_df, predicted_price).alias("negative_probability"),
    )


def _fit_value_model(train_df: DataFrame) -> Column:
    """Fit a median regression to the change from 24 hours earlier and return the baseline plus that correction."""
    return col("baseline") + linear.fit_median_regression(
        train_df, list(_feature_columns()), col("actual") - col("baseline")
    )


def _fit_risk_model(train_df: DataFrame, forecast: Column) -> Column:
    """Estimate the negative-price probability by logistic regression on the forecast scaled by recent volatility.

    Negative prices are rare. Using the forecast as the feature lets the model learn from all hours, not only those.
    """
    margin = clamp(forecast / (col("recent_spread") + 1), -2.0, 6.0)
    return linear.fit_logistic_regression(train_df, [margin], col("actual") < 0)


def _train_test_split(
    hourly_df: DataFrame, target_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split examples chronologically into training and test sets, dropping those without a baseline."""
    examples = _build_examples(_select_observed_hours(hourly_df, target_col))
    is_test = col("day") >= _find_first_test_day(examples)
    valid_df = examples.filter(col("baseline").isNotNull())
    return valid_df.filter(~is_test), valid_df.filter(is_test)


def _select_observed_hours(df: DataFrame, target_col: str) -> DataFrame:
    return df.filter(col(target_col).isNotNull()).select(
        "country", "hour_utc", col(target_col).alias("actual")
    )


def _build_forecast_hours(observed: DataFrame) -> DataFrame:
    """Return the hours of each country's last observed day, shifted forward by one day."""
    days = observed.groupBy("country", utc.date("hour_utc").alias("day")).agg(
        collect_list("hour_utc").alias("hours")
    )
    last_days = days.groupBy("country").agg(max_by("hours", "day").alias("hours"))
    hourly_df = last_days.select("country", explode("hours").alias("hour_utc"))
    return hourly_df.withColumn(
        "hour_utc", utc.add_minutes("hour_utc", utc.HOURS_PER_DAY * 60)
    )


def _build_examples(hourly_df: DataFrame) -> DataFrame:
    """Materialize each hour's ``actual`` value, ``baseline`` (24-hour lag) and features for model fitting."""
    features = _feature_columns()
    features_df = _with_lag_features(hourly_df).withColumns(features)
    examples = features_df.select(
        "country", "hour_utc", "day", "actual", "baseline", "recent_spread", *features
    )
    return create_application_scratch(hourly_df.sparkSession).keep(examples)


def _find_first_test_day(examples: DataFrame) -> int | None:
    """Return the first test day. Collecting distinct days is safe: the set is bounded by the date range."""
    days_desc = sort_array(collect_set("day"), asc=False)
    n_test_days = ceil(size(days_desc) / TEST_SPLIT_DIVISOR).cast("int")
    return examples.agg(get(days_desc, n_test_days - 1)).first()[0]


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add lag and rolling features using only data available at the end of the previous day.

    ``baseline`` and ``usual`` are the same hour's previous-day value and rolling mean. The ``day_`` columns
    summarize the previous day, and the ``recent_`` columns summarize all hours of the last ``LOOKBACK_DAYS`` days.
    """
    actual, day = col("actual"), col("day")

    def add_same_hour_features(df: DataFrame, by_day: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "baseline": F.max(actual).over(by_day.rangeBetween(-1, -1)),
                "usual": avg(actual).over(by_day.rangeBetween(-LOOKBACK_DAYS, -1)),
                "usual_so_far": avg(actual).over(
                    by_day.rangeBetween(1 - LOOKBACK_DAYS, Window.currentRow)
                ),
            }
        )

    def add_daily_features(df: DataFrame, by_day: WindowSpec) -> DataFrame:
        previous_day = by_day.rangeBetween(-1, -1)
        lookback_window = by_day.rangeBetween(-LOOKBACK_DAYS, -1)
        return df.withColumns(
            {
                "day_mean": avg(actual).over(previous_day),
                "day_open": min_by(actual, "hour_utc").over(previous_day),
                "day_close": max_by(actual, "hour_utc").over(previous_day),
                "usual_close": max_by("usual_so_far", "hour_utc").over(previous_day),
                "recent_mean": avg(actual).over(lookback_window),
                "recent_spread": stddev_pop(actual).over(lookback_window),
            }
        )

    df = hourly_df.withColumns(
        {"day": utc.to_epoch_day("hour_utc"), "hour": utc.hour_of_day("hour_utc")}
    )
    df = timeline.apply_blocked_window(
        df, ["country", "hour"], day, add_same_hour_features, LOOKBACK_DAYS
    )
    return timeline.apply_blocked_window(
        df, ["country"], day, add_daily_features, LOOKBACK_DAYS
    )


def _feature_columns() -> dict[str, Column]:
    """Return features that predict the change from the same hour yesterday, in the units of the series."""
    recent_stddev = col("recent_spread")
    close = col("day_close")
    decay = exp(-col("hour") / _DECAY_HOURS)
    # Clamp outliers so that a spike in yesterday's open or close cannot distort the whole day's forecast.
    close_deviation = clamp(
        close - col("usual_close"), -3 * recent_stddev, 3 * recent_stddev
    )
    drift = clamp(close - col("day_open"), -3 * recent_stddev, 3 * recent_stddev)
    return {
        "hour_reversion": col("usual") - col("baseline"),
        "level_reversion": col("recent_mean") - col("day_mean"),
        "early_level_reversion": (col("recent_mean") - col("day_mean")) * decay,
        "close_surprise": close_deviation,
        "early_close_surprise": close_deviation * decay,
        "drift": drift,
        "early_drift": drift * decay,
        "weekend_today": _weekend_indicator(0) * recent_stddev,
        "weekend_yesterday": _weekend_indicator(1) * recent_stddev,
    }


def _weekend_indicator(days_ago: int) -> Column:
    return utc.is_weekend(date_from_unix_date(col("day") - days_ago)).cast("double")
