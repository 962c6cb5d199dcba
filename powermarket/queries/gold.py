"""Queries that build the silver and gold tables and the warehouse star schema from parsed points."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from powermarket.operators import dashboard, gold, marts, silver
from powermarket.plans import refresh, star_schema
from powermarket.plans.gold import rebuild_gold
from powermarket.plans.serving import Panels
from powermarket.plans.silver import rebuild_silver
from powermarket.queries.dashboard import DEFAULT_VIEW
from powermarket.queries.derived import Derived, build_scratch_marts
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.warehouse import Warehouse


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the parsed prices, then write and return the silver table."""
    table = Lake.for_rebuilds(spark).prices
    table.overwrite(Derived(spark, data_dir).prices)
    return table.read()


def production_type_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and renewable flag of every production type in the data, including unknown codes."""
    inputs = Inputs(spark, data_dir)
    distinct_types = inputs.generation_points.select("psr_type").distinct()
    return silver.with_type_attributes(distinct_types, inputs.production_types)


def generation_mix(
    spark: SparkSession, data_dir: str, renewable_codes: Collection[str] | None = None
) -> DataFrame:
    """Compute total and renewable generation and the renewable share per timestamp, even if it has no price."""
    inputs = Inputs(spark, data_dir)
    generation = silver.build_silver_generation(
        inputs.generation_points, inputs.production_types, renewable_codes
    )
    return gold.compute_generation_mix(generation)


def gold_hourly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold market table: prices left-joined to the generation mix on country and timestamp."""
    table = Lake.for_rebuilds(spark).hourly_market
    table.overwrite(Derived(spark, data_dir).hourly_market)
    return table.read()


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily price statistics and renewable share to gold, and return them sorted by date and country."""
    table = Lake.for_rebuilds(spark).daily_summary
    table.overwrite(Derived(spark, data_dir).daily_summary)
    return table.read().orderBy("date", "country")


def gold_export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold, load it into the warehouse, and reconcile source and target row counts per country."""
    tables = Derived(spark, data_dir)
    lake = Lake.for_rebuilds(spark)
    warehouse = Warehouse.scratch(spark)
    rebuild_gold(lake, tables.prices, tables.generation)
    star_schema.load_gold(lake, warehouse)
    return star_schema.reconcile_load(lake, warehouse)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema from gold and return the market fact table."""
    return build_scratch_marts(spark, data_dir).table("fct_hourly_market")


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and return the failure count for each of its thirteen data tests."""
    return star_schema.run_data_tests(build_scratch_marts(spark, data_dir))


def dashboard_from_marts(
    spark: SparkSession, data_dir: str, view: dashboard.ViewFilter = DEFAULT_VIEW
) -> DataFrame:
    """Materialize the star schema and return a dashboard view's countries, KPIs, charts and daily table."""
    return Panels(build_scratch_marts(spark, data_dir), view).items()


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension in dashboard display order."""
    return dashboard.get_country_options(
        marts.dim_country(Derived(spark, data_dir).staged_market)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension covering every date in either fact table."""
    # The daily fact table is aggregated from the market fact table, so it adds no new dates.
    return marts.dim_date(
        Derived(spark, data_dir).staged_market.select("date_day").distinct()
    )


def stg_hourly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market staging model, which adds the join key for the date dimension."""
    return Derived(spark, data_dir).staged_market


def fct_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily fact table directly from parsed points via its staging model."""
    return marts.fct_daily_summary(Derived(spark, data_dir).staged_daily)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the bronze files and new responses, and return the daily fact table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.for_rebuilds(spark)
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(
        lake,
        warehouse,
        inputs.production_types,
        inputs.feed_responses,
        inputs.bronze_files,
    )
    return warehouse.table("fct_daily_summary")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from the bronze files and reconcile row counts between consecutive layers."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.for_rebuilds(spark)
    warehouse = Warehouse.scratch(spark)
    feeds = rebuild_silver(lake, inputs.bronze_files, inputs.production_types)
    rebuild_gold(lake, lake.prices.read(), lake.generation.read())
    star_schema.load_gold(lake, warehouse)
    star_schema.build(warehouse)
    return star_schema.reconcile_layers(lake, warehouse, feeds)
