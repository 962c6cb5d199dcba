"""Readers for the six input tables, each a ``<table>.parquet`` file or directory in the input directory."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from powermarket import codes, schemas
from powermarket.session import apply_default_settings
from powermarket.sources.filesystem import escape_glob, exists

SCHEMAS = {
    "feed_responses": schemas.FEED_RESPONSES,
    "bronze_files": schemas.BRONZE_FILES,
    "price_points": schemas.PRICE_POINTS,
    "generation_points": schemas.GENERATION_POINTS,
    "production_types": schemas.PRODUCTION_TYPES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
}

MAX_BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Inputs:
    """Typed access to the input tables in ``folder``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_default_settings(self.spark)

    @property
    def feed_responses(self) -> DataFrame:
        """One row per fetch of a feed, country and day, with its outcome and payload."""
        return self.read("feed_responses")

    @property
    def bronze_files(self) -> DataFrame:
        """One row per landed file, with its metadata and content."""
        return self.read("bronze_files")

    @property
    def price_points(self) -> DataFrame:
        """Parsed prices before deduplication, with landing timestamps."""
        return self.read("price_points")

    @property
    def generation_points(self) -> DataFrame:
        """Parsed generation before deduplication, with landing timestamps."""
        return self.read("generation_points")

    @property
    def production_types(self) -> DataFrame:
        """Lookup table of production type names and renewable flags."""
        return self.read("production_types")

    @property
    def dashboard_requests(self) -> DataFrame:
        """The filter parameters of each dashboard request."""
        return self.read("dashboard_requests")

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input directory."""
        return exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            escape_glob(self.path(table))
        )

    def stream(
        self, table: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        # The file source requires a directory or a glob; using a glob also supports single-file tables.
        pattern = f"{escape_glob(self.folder)}/{{{table}.parquet}}"
        return (
            file_stream_reader(self.spark, max_bytes_per_batch)
            .schema(SCHEMAS[table])
            .parquet(pattern)
        )


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up every new file and processes backlogs in size-limited micro-batches."""
    # By default, Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def standard_production_types(spark: SparkSession) -> DataFrame:
    """Build the ``production_types`` lookup table from the built-in code list."""
    names = codes.PRODUCTION_TYPE_NAMES
    columns = [
        list(names),
        list(names.values()),
        [code in codes.RENEWABLE_TYPES for code in names],
    ]
    return spark.createDataFrame(
        pa.table(columns, names=schemas.PRODUCTION_TYPES.names)
    )
