"""Queries for landing raw payloads and monitoring ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from powermarket.operators import landing, monitoring, parsing
from powermarket.plans import bronze
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake


def bronze_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target path, format and size of each successful fetch, as a dry run of landing."""
    files = landing.responses_as_files(Inputs(spark, data_dir).feed_responses)
    return files.select(
        "fetch_id", "path", "ext", col("size_bytes").alias("n_bytes")
    ).distinct()


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched responses unmodified, and return the fingerprint of each stored file."""
    lake = Lake.scratch(spark)
    bronze.land(lake, Inputs(spark, data_dir).feed_responses)
    return landing.compute_fingerprints(lake.files.read())


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file, showing invalid paths and extensions that do not match the content."""
    return parsing.build_inventory(Inputs(spark, data_dir).bronze_files)


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's fetches by outcome, and list the countries with no successful fetch."""
    return monitoring.build_run_report(Inputs(spark, data_dir).feed_responses)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a file has landed for every expected feed, country and day."""
    return monitoring.feed_coverage(Inputs(spark, data_dir).bronze_files)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges to backfill, since daily ingestion does not retry missed days."""
    return monitoring.build_refetch_plan(Inputs(spark, data_dir).feed_responses)
