"""Streaming queries. Each processes all available input, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import create_application_scratch
from powermarket.streaming import ingestion, market


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver and gold as files land, parsing each file once, and return the daily summary."""
    inputs, lake, checkpoint = _prepare_stream_context(spark, data_dir)
    files = inputs.stream("bronze_files")
    ingestion.files_to_gold(
        files, inputs.production_types, lake, checkpoint
    ).awaitTermination()
    return lake.daily_summary.read()


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data freshness and unsuccessful fetches since the last success, per feed and country."""
    inputs, lake, checkpoint = _prepare_stream_context(spark, data_dir)
    ingestion.feed_status(
        inputs.stream("feed_responses"), lake, checkpoint
    ).awaitTermination()
    return lake.feed_status.read()


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming generation points, appending each distinct row to silver exactly once."""
    inputs, lake, checkpoint = _prepare_stream_context(spark, data_dir)
    points = inputs.stream("generation_points")
    ingestion.generation_to_silver(
        points, inputs.production_types, lake, checkpoint
    ).awaitTermination()
    return lake.generation.read()


def stream_current_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the price and generation streams into a market table where revisions replace old values."""
    inputs, lake, checkpoint = _prepare_stream_context(spark, data_dir)
    prices = inputs.stream("price_points")
    generation = inputs.stream("generation_points")
    market.current_market(
        prices, generation, inputs.production_types, lake, checkpoint
    ).awaitTermination()
    return lake.current_market.read()


def stream_sliding_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming price statistics per country over 24-hour windows that slide every six hours."""
    inputs, lake, checkpoint = _prepare_stream_context(spark, data_dir)
    market.sliding_prices(
        inputs.stream("price_points"), lake, checkpoint
    ).awaitTermination()
    return lake.price_windows.read()


def _prepare_stream_context(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Lake, str]:
    return (
        Inputs(spark, data_dir),
        Lake.scratch(spark),
        create_application_scratch(spark).folder,
    )
