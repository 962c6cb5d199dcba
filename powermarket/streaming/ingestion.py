"""Streaming jobs over ingested data: raw files, fetch results and parsed points."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from powermarket import schemas
from powermarket.functions import utc
from powermarket.operators import monitoring, parsing, silver
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.plans.gold import add_points
from powermarket.plans.silver import append_generation, record_errors
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import temporary_scratch
from powermarket.sources.table import period_number
from powermarket.streaming import runner


def files_to_gold(
    files: DataFrame,
    production_types: DataFrame,
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Parse each new file once, append its rows to silver and refresh the affected days in gold.

    The file source never reprocesses a path it has seen. For files that are overwritten in place, use
    :func:`powermarket.plans.file_load.load_changed_files`.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(lake.spark) as scratch:
            parsed_df = scratch.keep(parsing.parse_files(batch_df))
            run_concurrently(
                lake.spark,
                lambda: add_points(lake, parsing.points(parsed_df), production_types),
                lambda: record_errors(lake, parsed_df),
            )

    return runner.start(files, process_batch, checkpoint, every)


def generation_to_silver(
    points: DataFrame,
    production_types: DataFrame,
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct generation point to silver exactly once, no matter how late duplicates arrive."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(lake.spark) as scratch:
            append_generation(
                lake,
                batch_df,
                CountryDays.touched_by(lake, scratch, batch_df),
                production_types,
            )

    return runner.start(
        points.select(silver.GENERATION_ROW), process_batch, checkpoint, every
    )


def feed_status(
    responses: DataFrame, lake: Lake, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the status of each feed and country, handling out-of-order fetches.

    A late-arriving success can fall between fetches already counted as misses, so a running total would be
    incorrect. Each fetch is logged once, without its payload. Each batch reads and re-aggregates only the
    affected months of the log, then merges the monthly aggregates into the current status.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(lake.spark) as scratch:
            fetches_df = scratch.keep(batch_df.distinct())
            months = lake.fetch_log.partitions_of(fetches_df)
            lake.fetch_log.rewrite(
                months,
                lambda existing_df: existing_df.unionByName(fetches_df).distinct(),
            )
            log_df = lake.fetch_log.read(months).withColumn(
                "month", period_number(utc.date("fetched_at"), "month")
            )
            lake.feed_months.upsert(
                scratch.keep(monitoring.feed_status(log_df, "month")),
                [*monitoring.FEED_KEY, "month"],
            )
            lake.feed_status.replace(
                None, monitoring.merge_statuses(lake.feed_months.read(), "month")
            )

    # Select on the stream so that column pruning excludes the payloads from the scan.
    return runner.start(
        responses.select(schemas.FETCH_LOG.names), process_batch, checkpoint, every
    )
