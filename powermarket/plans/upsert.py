"""Upsert into the current-value tables, keeping the latest version of each key.

A merge compares only the country-days affected by its updates and rewrites only their partitions, copying
the other rows in them unchanged. Inserted and updated rows are tagged with ``merge_no``; rerunning a merge
with the same number is idempotent.
"""

from pyspark.sql import DataFrame

from powermarket import codes
from powermarket.operators import parsing, silver, versions
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.plans.silver import record_errors
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import temporary_scratch
from powermarket.sources.table import Transform, Table


def upsert_prices(lake: Lake, points: DataFrame, merge_no: int) -> None:
    """Upsert price points into the current prices table."""
    updates = silver.drop_null_prices(points)

    def merge_updates(stored: DataFrame) -> DataFrame:
        return versions.merge(
            stored, updates, versions.PRICE_KEY, versions.PRICE_ORDER, merge_no
        )

    _rewrite_affected_days(updates, lake, lake.current_prices, merge_updates)


def upsert_price_files(lake: Lake, files: DataFrame, merge_no: int) -> None:
    """Upsert prices from a file listing, versioned by file modification time, and record parse errors."""
    with temporary_scratch(lake.spark) as scratch:
        parsed = scratch.keep(
            parsing.parse_files(parsing.feed_files(files, codes.PRICES))
        )
        points = silver.price_points(parsing.points(parsed))
        run_concurrently(
            lake.spark,
            lambda: upsert_prices(lake, points, merge_no),
            lambda: record_errors(lake, parsed),
        )


def upsert_generation(
    lake: Lake, points: DataFrame, production_types: DataFrame, merge_no: int
) -> None:
    """Upsert generation points into the current generation table."""
    updates = silver.drop_null_quantities(points)

    def merge_updates(stored: DataFrame) -> DataFrame:
        merged = versions.merge(
            stored,
            updates,
            versions.GENERATION_KEY,
            versions.GENERATION_ORDER,
            merge_no,
        )
        return silver.with_type_attributes(merged, production_types)

    _rewrite_affected_days(updates, lake, lake.current_generation, merge_updates)


def _rewrite_affected_days(
    updates: DataFrame, lake: Lake, table: Table, transform: Transform
) -> None:
    if not table.exists():
        table.append(transform(table.read()))
        return
    with temporary_scratch(lake.spark) as scratch:
        CountryDays.touched_by(lake, scratch, updates).rewrite(table, transform)
