"""Machine learning queries: price regression, forecasting, imputation, price regions and profile clustering."""

from pyspark.sql import DataFrame, SparkSession

from powermarket.models import (
    forecasting,
    imputation,
    regions,
    regression,
    robust,
    shapes,
)
from powermarket.operators import cross_border
from powermarket.queries.derived import Derived


def renewable_effect_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on renewable share per country, using a robust fit to limit the influence of spikes."""
    return robust.fit_robust_share_effect(Derived(spark, data_dir).hourly_market)


def renewable_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of renewable share on price, controlling for day and hour-of-day effects."""
    return regression.fit_adjusted_share_effect(
        Derived(spark, data_dir).resampled_market
    )


def price_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each country's hourly price per gigawatt of each production type."""
    tables = Derived(spark, data_dir)
    return regression.fit_production_type_effects(
        tables.hourly_prices, tables.hourly_generation
    )


def coupled_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price regions as connected components of countries linked by similar daily prices."""
    daily_prices = cross_border.compute_daily_prices(Derived(spark, data_dir).prices)
    return regions.find_price_regions(
        daily_prices.select("country").distinct(),
        cross_border.find_coupled_pairs(daily_prices),
    )


def price_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster country-days into four typical price profiles, such as a midday dip or an evening peak."""
    return shapes.cluster_daily_shapes(Derived(spark, data_dir).hourly_prices)


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day hourly prices, using the most recent 20% of days as the test set."""
    return forecasting.forecast_prices(Derived(spark, data_dir).hourly_prices)


def negative_price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day negative price probabilities per hour, using the most recent days as the test set."""
    return forecasting.forecast_negative_price_risk(
        Derived(spark, data_dir).hourly_prices
    )


def price_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast prices and negative price probabilities for the day after each country's price data ends."""
    return forecasting.forecast_next_day_prices(Derived(spark, data_dir).hourly_prices)


def renewable_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next-day hourly renewable share, using the most recent 20% of days as the test set."""
    return forecasting.forecast_shares(Derived(spark, data_dir).hourly_mix)


def renewable_share_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the renewable share for hours with a price but no generation data, validating on held-out days."""
    return imputation.impute_shares(Derived(spark, data_dir).resampled_market)
