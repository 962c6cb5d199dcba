"""Intermediate DataFrames shared across queries, derived lazily from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from powermarket.operators import gold, marts, resampling, silver, versions
from powermarket.plans import star_schema
from powermarket.sources.inputs import Inputs
from powermarket.sources.warehouse import Warehouse


class Derived(Inputs):
    """The input tables and the DataFrames derived from them. Nothing is persisted or cached."""

    @property
    def points(self) -> DataFrame:
        """The union of the parsed price and generation points."""
        return silver.union_feeds(self.price_points, self.generation_points)

    # These tables drop only exact duplicates, so both original and revised values are included.

    @property
    def prices(self) -> DataFrame:
        """Silver prices."""
        return silver.silver_prices(self.price_points)

    @property
    def generation(self) -> DataFrame:
        """Silver generation."""
        return silver.build_silver_generation(
            self.generation_points, self.production_types
        )

    @property
    def hourly_market(self) -> DataFrame:
        """The gold market table."""
        return gold.hourly_market(self.prices, self.generation)

    @property
    def daily_summary(self) -> DataFrame:
        """The gold daily summary table."""
        return gold.daily_summary(self.hourly_market)

    @property
    def staged_market(self) -> DataFrame:
        """The staging view of the market table."""
        return marts.stg_hourly_market(self.hourly_market)

    @property
    def staged_daily(self) -> DataFrame:
        """The staging view of the daily summary table."""
        return marts.stg_daily_summary(self.daily_summary)

    # These tables use only the latest value per key.

    @property
    def latest_prices(self) -> DataFrame:
        """The latest price per country and timestamp."""
        return versions.latest_prices(self.price_points)

    @property
    def latest_generation(self) -> DataFrame:
        """The latest generation quantity per country, timestamp and production type."""
        return versions.latest_generation(self.generation_points)

    @property
    def hourly_prices(self) -> DataFrame:
        """The latest prices, averaged per UTC hour."""
        return resampling.hourly_prices(self.latest_prices)

    @property
    def hourly_generation(self) -> DataFrame:
        """The latest generation quantities, averaged per UTC hour and production type."""
        return resampling.hourly_generation(self.latest_generation)

    @property
    def hourly_mix(self) -> DataFrame:
        """Total and renewable generation per UTC hour."""
        return resampling.hourly_mix(self.latest_generation, self.production_types)

    @property
    def resampled_market(self) -> DataFrame:
        """Price and generation mix per UTC hour."""
        return resampling.resampled_market(
            self.latest_prices, self.latest_generation, self.production_types
        )


def build_scratch_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the star schema from the parsed points and return the scratch warehouse containing it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store("hourly_market", Derived(spark, data_dir).hourly_market)
    warehouse.store(
        "daily_summary", gold.daily_summary(warehouse.table("hourly_market"))
    )
    star_schema.build(warehouse)
    return warehouse
