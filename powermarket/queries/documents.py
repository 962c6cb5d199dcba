"""Bronze-to-silver queries: unpacking, parsing, validating and recovering documents."""

from pyspark.sql import DataFrame, SparkSession

from powermarket import codes, schemas
from powermarket.operators import layout, parsing, recovery, silver
from powermarket.plans.drift import audit_drift
from powermarket.plans.silver import rebuild_generation, rebuild_prices
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import create_application_scratch


def bronze_to_silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver prices table from the raw price files, and return it."""
    lake = Lake.for_rebuilds(spark)
    rebuild_prices(lake, Inputs(spark, data_dir).bronze_files)
    return lake.prices.read()


def bronze_to_silver_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver generation table from the raw generation files, and return it."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.for_rebuilds(spark)
    rebuild_generation(lake, inputs.bronze_files, inputs.production_types)
    return lake.generation.read()


def unpack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the payloads into individual documents, one per zip member or plain file."""
    return parsing.documents(Inputs(spark, data_dir).bronze_files)


def parsed_point_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both feeds into points with their source file positions, providing lineage for silver values."""
    return parsing.points(_parse_feed(spark, data_dir)).drop("dt", "landed_at")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price files into the ``price_points`` table used by the price analyses."""
    points = parsing.points(_parse_feed(spark, data_dir, codes.PRICES))
    return silver.price_points(points).to(schemas.PRICE_POINTS)


def parse_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the generation files into the ``generation_points`` table used by the generation mix analyses."""
    points = parsing.points(_parse_feed(spark, data_dir, codes.GENERATION))
    return silver.generation_points(points).to(schemas.GENERATION_POINTS)


def known_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the resolutions per feed and country, including when each was used and whether it is skipped."""
    return parsing.summarize_resolutions(_parse_feed(spark, data_dir))


def typed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the production types in each generation file, excluding consumption series."""
    return parsing.get_production_series(_parse_feed(spark, data_dir, codes.GENERATION))


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all feed files and return the first error for each invalid file."""
    return parsing.get_parse_errors(_parse_feed(spark, data_dir))


def parse_error_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the invalid file count and the first ``size`` parse errors per feed, for troubleshooting."""
    return parsing.sample_errors(
        create_application_scratch(spark).keep(parse_errors(spark, data_dir)), size
    )


def parse_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the retained and silently skipped points in valid documents, including skip reasons."""
    return parsing.audit_skipped_points(_parse_feed(spark, data_dir))


def damaged_document_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete points from truncated or malformed documents to avoid losing a full day of data."""
    return recovery.recover_points(Inputs(spark, data_dir).bronze_files)


def document_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all element paths in the feed documents to detect schema drift, such as wrapped or moved elements."""
    return layout.audit_layout(Inputs(spark, data_dir).bronze_files)


def rebuild_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reparsed feeds with stored points, counting matching, mismatched and missing keys per country-day."""
    inputs = Inputs(spark, data_dir)
    stored_points = silver.union_feeds(inputs.price_points, inputs.generation_points)
    return audit_drift(Lake.for_rebuilds(spark), inputs.bronze_files, stored_points)


def _parse_feed(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    return parsing.parse_files(
        parsing.feed_files(Inputs(spark, data_dir).bronze_files, kind)
    )
