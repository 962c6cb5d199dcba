"""The warehouse: a database of named tables and views in the Spark catalog."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from powermarket import schemas
from powermarket.session import apply_default_settings
from powermarket.sources.filesystem import exists, qualify_path
from powermarket.sources.scratch import create_application_scratch
from powermarket.sources.table import Transform, Table, period_number

# Tables that grow over time, mapped to their schema and time column.
TIME_PARTITIONED_TABLES = {
    "hourly_market": (schemas.HOURLY_MARKET, "datetime_utc"),
    "daily_summary": (schemas.DAILY_SUMMARY, "date"),
    "fct_hourly_market": (schemas.FCT_HOURLY_MARKET, "datetime_utc"),
    "fct_daily_summary": (schemas.FCT_DAILY_SUMMARY, "date_day"),
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored as Parquet under ``location``.

    Tables that grow over time are partitioned by UTC ``period``, so views of recent days
    and daily updates scan only the partitions they need.
    """

    spark: SparkSession
    location: str
    database: str = "powermarket"
    period: str = "month"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"{self.database!r} is not a plain database name")
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location"
        apply_default_settings(self.spark).sql(
            statement, args={"location": qualify_path(self.spark, self.location)}
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, temporary warehouse whose files last for the lifetime of the Spark application.

        If a metastore is configured, the database entry outlives the application.
        """
        return cls(
            spark,
            create_application_scratch(spark).folder,
            f"powermarket_scratch_{uuid.uuid4().hex[:12]}",
        )

    def table(self, name: str, start_date: Column | None = None) -> DataFrame:
        """Read a table or view. For time-partitioned tables, prune partitions before the one holding ``start_date``."""
        df = self.spark.table(self._registered(name))
        if name not in TIME_PARTITIONED_TABLES:
            return df
        period_column = self.dated(name).period_column
        if start_date is not None:
            df = df.filter(col(period_column) >= period_number(start_date, self.period))
        return df.drop(period_column)

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self._path(name)}/_SUCCESS")

    def dated(self, name: str) -> Table:
        """Return the underlying :class:`Table` for one of the ``TIME_PARTITIONED_TABLES``."""
        schema, time_column = TIME_PARTITIONED_TABLES[name]
        return Table(
            self.spark, self._path(name), schema, None, time_column, self.period
        )

    def store(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as a table, overwriting any existing table with that name."""
        if name in TIME_PARTITIONED_TABLES:
            self.dated(name).overwrite(df)
            self._register_partitions(name)
        else:
            writer = df.write.format("parquet").option("path", self._path(name))
            writer.mode("overwrite").saveAsTable(f"{self.database}.{name}")

    def rewrite_around(self, name: str, df: DataFrame, transform: Transform) -> None:
        """Rewrite the time partitions that ``df`` maps to by applying ``transform`` to their existing rows."""
        self.dated(name).rewrite_around(df, transform)
        self._register_partitions(name)

    def define_view(self, name: str, source: str, select_list: Sequence[str]) -> None:
        """Create or replace a view that selects SQL expressions from the table ``source``."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{name} AS "
            f"SELECT {', '.join(select_list)} FROM {self._registered(source)}"
        )

    def _registered(self, name: str) -> str:
        """Return the qualified table name, registering the table if needed.

        Without a metastore, each session starts with an empty catalog.
        """
        qualified_name = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(qualified_name):
            return qualified_name
        if name in TIME_PARTITIONED_TABLES and self.dated(name).exists():
            self._register_partitions(name)
        else:
            self.spark.catalog.createTable(qualified_name, self._path(name), "parquet")
        return qualified_name

    def _register_partitions(self, name: str) -> None:
        table = self.dated(name)
        qualified_name = f"{self.database}.{name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({table.period_column} INT) LOCATION :path",
            args={"path": table.path},
        )
        self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")

    def _path(self, name: str) -> str:
        return qualify_path(self.spark, f"{self.location}/{name}")
