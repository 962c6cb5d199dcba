"""Data quality checks on the parsed feeds: nulls, duplicates, revisions, orphans, gaps and late arrivals."""

from pyspark.sql import DataFrame, SparkSession

from powermarket import codes
from powermarket.operators import marts, monitoring, quality, sketches
from powermarket.plans.concurrency import run_concurrently
from powermarket.queries.derived import Derived
from powermarket.sources.scratch import create_application_scratch


def silver_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, null timestamps and exact duplicates in each feed before deduplication."""
    tables = Derived(spark, data_dir)
    price_audit = quality.audit_feed(tables.price_points, codes.PRICES)
    return price_audit.union(
        quality.audit_feed(tables.generation_points, codes.GENERATION)
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the points with a null timestamp or value, along with their source delivery."""
    return quality.find_null_points(Derived(spark, data_dir).points)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that remain duplicated in silver because their value was revised."""
    return quality.find_conflicting_keys(Derived(spark, data_dir).points)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generation rows whose country, day or production type is missing from its dimension table."""
    tables = Derived(spark, data_dir)
    scratch = create_application_scratch(spark)
    market = tables.staged_market
    countries, dates = run_concurrently(
        spark,
        lambda: scratch.keep(marts.dim_country(market)),
        lambda: scratch.keep(market.select("date_day").distinct()),
    )
    return quality.find_generation_orphans(
        tables.generation_points, countries, dates, tables.production_types
    )


def market_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, price-only and generation-only timestamps in the market join per country and day."""
    return quality.compute_join_coverage(Derived(spark, data_dir).points)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing hours in each price or generation series."""
    return monitoring.series_gaps(Derived(spark, data_dir).points)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of redelivered days per feed and country."""
    return monitoring.summarize_late_arrivals(Derived(spark, data_dir).points)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where retaining both original and revised values inflates generation and shifts the renewable share."""
    tables = Derived(spark, data_dir)
    return quality.revision_impact(tables.generation_points, tables.production_types)


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicate and revision counts in a single scan, without shuffling the points."""
    return sketches.estimate_duplicates(Derived(spark, data_dir).points)
