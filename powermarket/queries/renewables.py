"""Analyses of the generation mix and its effect on prices."""

from pyspark.sql import DataFrame, SparkSession

from powermarket.operators import (
    gold,
    load_shifting,
    renewables,
    resampling,
    silver,
    sketches,
)
from powermarket.queries.derived import Derived
from powermarket.sources.lake import Lake


def market_hourly_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample both feeds to hourly resolution, so countries are weighted equally and no generation is dropped."""
    return Derived(spark, data_dir).resampled_market


def market_asof_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join prices to the generation mix, so 15-minute prices get the renewable share from an hourly feed."""
    tables = Derived(spark, data_dir)
    mix = gold.compute_generation_mix(
        silver.with_type_attributes(tables.latest_generation, tables.production_types)
    )
    return resampling.asof_join_mix(tables.latest_prices, mix)


def generation_by_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy per country and production type, with each type's share of the mix."""
    tables = Derived(spark, data_dir)
    return renewables.compute_monthly_energy(
        tables.hourly_generation, tables.production_types
    )


def renewable_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price change per percentage point of renewable share in each country, using least squares."""
    return renewables.fit_price_effect(Derived(spark, data_dir).hourly_market)


def price_by_renewable_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price and percentage of negative prices per country and renewable share band."""
    return renewables.aggregate_price_by_band(Derived(spark, data_dir).hourly_market)


def capture_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each production type's capture price with the base price, showing wind and solar cannibalization."""
    tables = Derived(spark, data_dir)
    return renewables.compute_capture_prices(
        tables.hourly_prices, tables.hourly_generation
    )


def greenest_hour_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price premium of the hour with the highest renewable share over the cheapest hour."""
    return load_shifting.greenest_hour_premium(
        Derived(spark, data_dir).resampled_market
    )


def approx_generation_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each production type's duration curve using only the stored yearly sketches."""
    table = Lake.scratch(spark).output_sketches
    table.overwrite(
        sketches.output_sketches(Derived(spark, data_dir).latest_generation)
    )
    return sketches.estimate_duration_curves(table.read())
