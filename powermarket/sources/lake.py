"""Data lake layout: the location and partitioning of each table."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from powermarket import codes, schemas
from powermarket.session import apply_default_settings
from powermarket.sources.scratch import create_application_scratch
from powermarket.sources.table import FILE_FORMATS, PERIODS, Table


@dataclass(frozen=True)
class Lake:
    """The locations of the bronze, silver, gold and export layers.

    Time series are partitioned by UTC ``period`` ("year", "month" or "day"). Incremental jobs read and
    rewrite whole partitions, so daily partitioning limits their work to the changed days. Yearly partitioning
    gives fewer, larger files for a lake that only gets full rebuilds. The period is fixed once tables are written.

    Yearly and monthly partitions are subpartitioned by country. A country has only a few hundred rows per day,
    so daily lakes skip that level to avoid small files. Their partition count grows only with the date range.
    """

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    export: str
    period: str = "day"
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {self.period!r}"
            )
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {', '.join(FILE_FORMATS)}, not {self.file_format!r}"
            )
        apply_default_settings(self.spark)

    @classmethod
    def under(cls, spark: SparkSession, root: str, **options: str) -> Self:
        """Return a lake with its bronze, silver, gold and export directories under ``root``."""
        return cls(
            spark,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            f"{root}/export",
            **options,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, **options: str) -> Self:
        """Create an empty temporary lake that is removed when the Spark application ends."""
        return cls.under(spark, create_application_scratch(spark).folder, **options)

    @classmethod
    def for_rebuilds(cls, spark: SparkSession) -> Self:
        """Create a :meth:`scratch` lake with yearly partitions, for jobs that only overwrite whole tables."""
        return cls.scratch(spark, period="year")

    @property
    def files(self) -> Table:
        """The bronze store: raw payloads keyed by path. Partitioned by day because landing is always incremental."""
        return replace(
            self._table(
                f"{self.bronze}/files", schemas.BRONZE_STORE, "kind", "dt", "day"
            ),
            unique_by="path",
        )

    @property
    def fetch_log(self) -> Table:
        """One row per fetch, without its payload."""
        return self._table(
            f"{self.bronze}/fetch_log", schemas.FETCH_LOG, "kind", "fetched_at", "month"
        )

    @property
    def feed_months(self) -> Table:
        """The status of each feed and country, aggregated separately for each fetch month."""
        return self._table(f"{self.bronze}/feed_months", schemas.FEED_MONTHS, "kind")

    @property
    def feed_status(self) -> Table:
        """Data freshness per feed and country."""
        return self._table(f"{self.bronze}/feed_status", schemas.FEED_STATUS, "kind")

    def points(self, kind: str) -> Table:
        """Return a feed's table of parsed points before deduplication, partitioned by the source file's ``dt``."""
        schema = (
            schemas.PRICE_POINTS if kind == codes.PRICES else schemas.GENERATION_POINTS
        )
        return replace(
            self._table(f"{self.silver}/{kind}_points", schema, None, "dt", "day"),
            sort_by="country",
        )

    @property
    def drift(self) -> Table:
        """The values for every key that differs between the stored points and a rebuild from bronze."""
        return replace(
            self._table(f"{self.silver}/drift", schemas.DRIFT, "kind", "datetime_utc"),
            gathers=False,
        )

    @property
    def prices(self) -> Table:
        """Deduplicated prices, including both original and revised values."""
        return self._series(f"{self.silver}/prices", schemas.PRICES)

    @property
    def generation(self) -> Table:
        """Deduplicated generation, including both original and revised values."""
        return self._series(f"{self.silver}/generation", schemas.GENERATION)

    @property
    def current_prices(self) -> Table:
        """The latest price per country and timestamp."""
        return self._series(f"{self.silver}/current_prices", schemas.CURRENT_PRICES)

    @property
    def current_generation(self) -> Table:
        """The latest quantity per country, timestamp and production type."""
        return self._series(
            f"{self.silver}/current_generation", schemas.CURRENT_GENERATION
        )

    @property
    def parse_errors(self) -> Table:
        """The files containing a document that failed to parse."""
        return self._table(
            f"{self.silver}/parse_errors",
            schemas.PARSE_ERRORS,
            "kind",
            "dt",
            self._summary_period,
        )

    @property
    def file_points(self) -> Table:
        """Parsed points with their source path, so that a file's rows can be retracted."""
        return self._series(f"{self.silver}/file_points", schemas.FILE_POINTS)

    @property
    def file_ledger(self) -> Table:
        """The file versions that the incremental load has started and finished processing."""
        return self._table(f"{self.silver}/file_ledger", schemas.FILE_LEDGER, "kind")

    @property
    def hourly_market(self) -> Table:
        """Every price joined with the generation mix at the same timestamp."""
        return self._series(f"{self.gold}/hourly_market", schemas.HOURLY_MARKET)

    @property
    def daily_summary(self) -> Table:
        """Price statistics and renewable share per country and day."""
        return self._by_country(
            f"{self.gold}/daily_summary",
            schemas.DAILY_SUMMARY,
            "date",
            self._summary_period,
        )

    @property
    def current_market(self) -> Table:
        """The market table built from only the latest prices and quantities."""
        return self._series(f"{self.gold}/current_market", schemas.HOURLY_MARKET)

    @property
    def price_windows(self) -> Table:
        """Price statistics over sliding windows."""
        partitioning = "window_start", self._summary_period
        return self._by_country(
            f"{self.gold}/price_windows", schemas.PRICE_WINDOWS, *partitioning
        )

    @property
    def output_sketches(self) -> Table:
        """Mergeable sketches of generation quantities per country, production type and year."""
        return self._table(
            f"{self.gold}/output_sketches", schemas.OUTPUT_SKETCHES, "country"
        )

    @property
    def _summary_period(self) -> str:
        """The partition period for tables with too few rows per day to justify daily partitions."""
        return "month" if self.period == "day" else self.period

    def _series(self, path: str, schema: StructType) -> Table:
        return self._by_country(path, schema, "datetime_utc", self.period)

    def _by_country(
        self, path: str, schema: StructType, time_column: str, period: str
    ) -> Table:
        """Return a table subpartitioned by country, or sorted by country if the lake uses daily partitions."""
        table = self._table(path, schema, "country", time_column, period)
        return (
            replace(table, partition_by=None, sort_by="country")
            if self.period == "day"
            else table
        )

    def _table(self, path: str, schema: StructType, *partitioning: str | None) -> Table:
        return Table(
            self.spark, path, schema, *partitioning, file_format=self.file_format
        )
