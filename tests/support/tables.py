"""Helpers for building DataFrames and Parquet input tables from Python rows."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from powermarket.sources.inputs import SCHEMAS
from tests.support.plain_parser import FeedFile


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all six input tables, leaving any omitted table empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_part_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def build_point_tables(files: list[FeedFile]) -> dict[str, list[tuple]]:
    """Build the price and generation point rows from the reference parser's output."""
    tables = {"price_points": [], "generation_points": []}
    for file in files:
        for point in file.kept:
            common_fields = (point.value, file.day, file.landed_at)
            if file.kind == "prices":
                tables["price_points"].append(
                    (file.country, point.instant, *common_fields)
                )
            else:
                tables["generation_points"].append(
                    (file.country, point.instant, point.psr_type, *common_fields)
                )
    return tables


def hourly_prices(
    spark: SparkSession,
    prices_by_country: dict[str, list],
    start: str = "2024-01-01T00:00",
) -> DataFrame:
    """Build a DataFrame of consecutive hourly prices per country, omitting hours whose price is None."""
    rows = [
        (country, at(start) + timedelta(hours=hour), float(price))
        for country, prices in prices_by_country.items()
        for hour, price in enumerate(prices)
        if price is not None
    ]
    return create_dataframe(
        spark, rows, "country string, hour_utc timestamp, price_eur_mwh double"
    )
