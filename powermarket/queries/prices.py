"""Price analyses: load shifting, price patterns and cross-border comparisons."""

from pyspark.sql import DataFrame, SparkSession

from powermarket.functions.frames import broadcast_if_small
from powermarket.operators import (
    cross_border,
    load_shifting,
    price_patterns,
    resampling,
    sketches,
    versions,
)
from powermarket.queries.derived import Derived
from powermarket.sources.scratch import create_application_scratch


def cheapest_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` hours of the day with the lowest average price in each country."""
    return load_shifting.cheapest_hours(Derived(spark, data_dir).prices, k)


def price_profile_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's weekday and weekend price profiles, with exact quantiles."""
    return load_shifting.compute_day_type_profile(Derived(spark, data_dir).prices)


def cheapest_load_window(
    spark: SparkSession, data_dir: str, hours: int = 4
) -> DataFrame:
    """Find the cheapest window of consecutive hours per country and day for a non-interruptible load."""
    return load_shifting.find_cheapest_window(
        Derived(spark, data_dir).hourly_prices, hours
    )


def flexible_load_savings(
    spark: SparkSession, data_dir: str, hours: int = 6
) -> DataFrame:
    """Compute the monthly savings from shifting an interruptible load to each day's cheapest hours."""
    return load_shifting.compute_flexible_savings(
        Derived(spark, data_dir).hourly_prices, hours
    )


def price_grid_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to a 15-minute grid, forward-filling coarser resolutions and missing points."""
    return resampling.forward_fill_grid(Derived(spark, data_dir).latest_prices)


def local_day_base_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base, peak and off-peak prices per Central European delivery day, following market convention."""
    return price_patterns.compute_base_and_peak(Derived(spark, data_dir).hourly_prices)


def market_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price and renewable share by country, year and month, with subtotals."""
    return price_patterns.compute_calendar_rollup(
        Derived(spark, data_dir).hourly_market
    )


def rolling_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14-day rolling averages of price, volatility and renewable share, plus day-over-day price changes."""
    return price_patterns.compute_rolling_trends(Derived(spark, data_dir).staged_daily)


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive negative-price hours, with the average renewable share of each."""
    tables = Derived(spark, data_dir)
    # Negative prices are rare, so filter to those hours before resampling generation.
    negative_hours = create_application_scratch(spark).keep(
        tables.hourly_prices.filter("price_eur_mwh < 0")
    )
    hour_keys = broadcast_if_small(negative_hours.select(resampling.HOUR_KEY))
    generation = versions.latest_generation(
        resampling.filter_by_hours(tables.generation_points, hour_keys)
    )
    mix = resampling.hourly_mix(generation, tables.production_types)
    return price_patterns.find_negative_episodes(
        negative_hours.join(mix.hint("merge"), resampling.HOUR_KEY, "left")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly price outliers relative to each country's trailing two-week baseline."""
    return price_patterns.detect_spikes(Derived(spark, data_dir).hourly_prices)


def cheapest_country_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest and most expensive countries per hour, and the price spread between them."""
    return cross_border.cheapest_country(Derived(spark, data_dir).hourly_prices)


def country_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average spread and correlation of daily prices for each pair of countries."""
    return cross_border.compute_price_spreads(
        cross_border.compute_daily_prices(Derived(spark, data_dir).prices)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per country and year."""
    return sketches.estimate_yearly_price_quantiles(Derived(spark, data_dir).prices)
