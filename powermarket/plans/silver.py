"""Build the silver tables from raw files, by full rebuild or incremental append."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from powermarket import codes
from powermarket.functions.frames import unseen
from powermarket.operators import parsing, silver
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import Scratch, temporary_scratch
from powermarket.sources.table import Table

log = logging.getLogger(__name__)

# Both feeds are rebuilt concurrently, but the parse errors table supports only one writer at a time.
_ERRORS_LOCK = threading.Lock()


@dataclass(frozen=True)
class FeedReport:
    """Metrics from rebuilding one feed. Point counts are taken before deduplication."""

    kind: str
    n_points: int
    n_null_instants: int
    n_duplicates: int
    n_bad_files: int


def rebuild_prices(lake: Lake, files: DataFrame) -> FeedReport:
    """Rebuild silver prices and the feed's parse errors from a file listing."""

    def to_silver(points: DataFrame) -> DataFrame:
        return silver.silver_prices(silver.price_points(points))

    return _rebuild_feed(lake, files, codes.PRICES, lake.prices, to_silver)


def rebuild_generation(
    lake: Lake, files: DataFrame, production_types: DataFrame
) -> FeedReport:
    """Rebuild silver generation and the feed's parse errors from a file listing."""

    def to_silver(points: DataFrame) -> DataFrame:
        return silver.build_silver_generation(
            silver.generation_points(points), production_types
        )

    return _rebuild_feed(lake, files, codes.GENERATION, lake.generation, to_silver)


def rebuild_silver(
    lake: Lake, files: DataFrame, production_types: DataFrame
) -> list[FeedReport]:
    """Rebuild both silver tables."""
    return run_concurrently(
        lake.spark,
        lambda: rebuild_prices(lake, files),
        lambda: rebuild_generation(lake, files, production_types),
    )


def append_prices(lake: Lake, points: DataFrame, days: CountryDays) -> None:
    """Append the price points that are not already in silver, so reruns are idempotent.

    ``days`` must cover the points, as they are deduplicated only against the stored rows for those days.
    """
    lake.prices.append(unseen(points, days.read(lake.prices), silver.PRICE_ROW))


def append_generation(
    lake: Lake, points: DataFrame, days: CountryDays, production_types: DataFrame
) -> None:
    """Append the generation points that are not already in silver, like :func:`append_prices`."""
    new_points = unseen(points, days.read(lake.generation), silver.GENERATION_ROW)
    lake.generation.append(silver.with_type_attributes(new_points, production_types))


def append_points(
    lake: Lake, points: DataFrame, days: CountryDays, production_types: DataFrame
) -> None:
    """Append the points of both feeds to their silver tables."""
    run_concurrently(
        lake.spark,
        lambda: append_prices(lake, silver.price_points(points), days),
        lambda: append_generation(
            lake, silver.generation_points(points), days, production_types
        ),
    )


def compact(lake: Lake, max_small_files: int = 4) -> None:
    """Compact partitions in which appends have left more than ``max_small_files`` small files. Rows are unchanged."""
    with temporary_scratch(lake.spark) as scratch:
        for table in (lake.prices, lake.generation, lake.file_points, lake.file_ledger):
            table.recover()
            table.rewrite(
                table.partitions_of(scratch.keep(table.fragmented(max_small_files))),
                lambda df: df,
            )


def record_errors(lake: Lake, parsed: DataFrame) -> None:
    """Record the parse errors in ``parsed``, and delete errors from earlier versions of the same files."""
    errors = parsing.get_parse_errors(parsed, "dt").distinct()
    lake.parse_errors.rewrite_around(
        parsed,
        lambda stored: stored.join(parsed, "path", "left_anti").unionByName(errors),
    )


def _rebuild_feed(
    lake: Lake,
    files: DataFrame,
    kind: str,
    table: Table,
    to_silver: Callable[[DataFrame], DataFrame],
) -> FeedReport:
    with temporary_scratch(lake.spark) as scratch:
        parsed = scratch.keep(parsing.parse_files(parsing.feed_files(files, kind)))
        points = parsing.points(parsed)
        errors = parsing.get_parse_errors(parsed, "dt")
        n_written, (n_points, n_null_timestamps), error_sample, _ = run_concurrently(
            lake.spark,
            lambda: table.overwrite(to_silver(points)),
            lambda: points.agg(count("*"), count_if(isnull("datetime_utc"))).first(),
            lambda: parsing.sample_errors(errors).collect(),
            lambda: _replace_errors(lake, kind, errors, scratch),
        )
    n_bad_files = error_sample[0].n_bad_files if error_sample else 0
    report = FeedReport(
        kind, n_points, n_null_timestamps, n_points - n_written, n_bad_files
    )
    log.info("%s", report)
    for error in sorted(error_sample):
        log.info(
            "bad file %d of %d, %s: %s",
            error.sample_rank,
            n_bad_files,
            error.path,
            error.message,
        )
    return report


def _replace_errors(lake: Lake, kind: str, errors: DataFrame, scratch: Scratch) -> None:
    table = lake.parse_errors
    with _ERRORS_LOCK:
        stored_errors = table.read().filter(col("kind") == kind)
        table.replace(
            (
                table.partitions_of(scratch.keep(stored_errors))
                if table.exists()
                else None
            ),
            errors,
        )
