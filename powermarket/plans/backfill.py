"""Backfill of one feed over a date range, after a parser fix or a redelivery."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from powermarket import codes
from powermarket.functions import exact
from powermarket.functions.frames import broadcast_if_small, union_by_name
from powermarket.operators import parsing, silver
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.silver import record_errors
from powermarket.sources import bronze_folder
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import create_application_scratch, temporary_scratch

DELIVERY_KEY = ["country", "dt"]


def backfill(
    lake: Lake, bronze: str | DataFrame, kind: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the stored points of every country and day in the range that has a file for this feed.

    ``bronze`` is a folder path or its file listing; files of other feeds or days are never opened. An empty or
    bad file also replaces its day's points, with no rows, and is recorded. Countries and days without a file
    are unchanged. The new points depend only on the files, so the backfill is idempotent and safe to restart.
    Returns the file, byte and bad file counts for each overwritten country and day.
    """
    if kind not in codes.FEEDS or start_date > end_date:
        raise ValueError(
            f"name one of {', '.join(codes.FEEDS)}, and a first day that is not after the last"
        )
    listing = (
        bronze_folder.scan(lake.spark, bronze, kind, start_date, end_date)
        if isinstance(bronze, str)
        else bronze
    )
    selected_files = parsing.feed_files(listing, kind).filter(
        col("dt").between(start_date, end_date)
    )
    table = lake.points(kind)
    with temporary_scratch(lake.spark) as scratch:
        parsed = scratch.keep(parsing.parse_files(selected_files, keep=("size_bytes",)))
        points = parsing.points(parsed).withColumnRenamed(
            "point_value", silver.VALUE_COLUMNS[kind]
        )

        def replace_deliveries(existing: DataFrame) -> DataFrame:
            unaffected = existing.join(
                broadcast_if_small(parsed.select(DELIVERY_KEY)),
                DELIVERY_KEY,
                "left_anti",
            )
            return unaffected.unionByName(points.select(table.schema.names))

        run_concurrently(
            lake.spark,
            lambda: table.rewrite_around(parsed, replace_deliveries),
            lambda: record_errors(lake, parsed),
        )
        is_first_document = col("doc_index") == 0
        file_stats = parsed.groupBy(DELIVERY_KEY).agg(
            count_if(is_first_document).alias("n_files"),
            F.sum(when(is_first_document, col("size_bytes"))).alias("n_bytes"),
            count("error").alias("n_bad_files"),
        )
        return create_application_scratch(lake.spark).keep(file_stats)


def build_backfill_report(
    file_stats: DataFrame, before: DataFrame, after: DataFrame, kind: str
) -> DataFrame:
    """Combine :func:`backfill` file stats with before/after row counts and the new mean, per country and day."""
    value = col(silver.VALUE_COLUMNS[kind]).alias("value")
    rows_before = before.select(*DELIVERY_KEY, lit(1).alias("rows_before"))
    rows_after = after.select(*DELIVERY_KEY, lit(1).alias("rows_after"), value)
    count_columns = ("n_files", "n_bytes", "n_bad_files", "rows_before", "rows_after")
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    return (
        union_by_name([file_stats, rows_before, rows_after])
        .groupBy(DELIVERY_KEY)
        .agg(*sums, exact.mean("value").alias("avg_value"))
    )
