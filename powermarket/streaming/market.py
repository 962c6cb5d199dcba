"""Streaming jobs that incrementally update the market tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import StreamingQuery

from powermarket.functions import utc
from powermarket.operators import gold, silver
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.plans.silver import append_prices
from powermarket.plans.upsert import upsert_generation, upsert_prices
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import temporary_scratch
from powermarket.streaming import runner

WINDOW_HOURS = 24
SLIDE_HOURS = 6

_WINDOW_KEY = ["country", "window_start"]


def current_market(
    prices: DataFrame,
    generation: DataFrame,
    production_types: DataFrame,
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join the price and generation streams into a market table in which revisions replace earlier values.

    Each side is upserted into its table of current values, and the join is recomputed for the affected
    country-days. Either side can therefore arrive first, or years late.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(lake.spark) as scratch:
            affected_days, *_ = run_concurrently(
                lake.spark,
                lambda: CountryDays.touched_by(lake, scratch, batch_df),
                lambda: upsert_prices(lake, silver.price_points(batch_df), batch_id),
                lambda: upsert_generation(
                    lake, silver.generation_points(batch_df), production_types, batch_id
                ),
            )
            join_inputs = affected_days.read(lake.current_prices), affected_days.read(
                lake.current_generation
            )
            affected_days.write(lake.current_market, gold.hourly_market(*join_inputs))

    points = silver.union_feeds(
        silver.drop_null_prices(prices), silver.drop_null_quantities(generation)
    )
    return runner.start(points.drop("dt"), process_batch, checkpoint, every)


def sliding_prices(
    prices: DataFrame, lake: Lake, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain price statistics over 24-hour windows that slide every six hours. Windows never expire.

    Prices are deduplicated on append to silver, and the affected windows are recomputed from that table.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(lake.spark) as scratch:
            windows = scratch.keep(_get_affected_windows(batch_df))
            affected_days = CountryDays.in_lake(lake, _get_overlapping_days(windows))
            append_prices(lake, batch_df, affected_days)
            window_stats_df = gold.price_windows(
                affected_days.read(lake.prices), WINDOW_HOURS, SLIDE_HOURS
            )
            updates_df = window_stats_df.join(windows, _WINDOW_KEY, "left_semi")
            lake.price_windows.rewrite_around(
                windows,
                lambda existing_df: existing_df.join(
                    windows, _WINDOW_KEY, "left_anti"
                ).unionByName(updates_df),
            )

    return runner.start(
        silver.drop_null_prices(prices).select(silver.PRICE_ROW),
        process_batch,
        checkpoint,
        every,
    )


def _get_affected_windows(prices: DataFrame) -> DataFrame:
    """Return the distinct windows that contain at least one of the prices."""
    window_starts = explode(
        gold.window_starts("datetime_utc", WINDOW_HOURS, SLIDE_HOURS)
    )
    return prices.select("country", window_starts.alias("window_start")).distinct()


def _get_overlapping_days(windows: DataFrame) -> DataFrame:
    """Return the distinct country-days that overlap the given windows."""
    last_minute = utc.add_minutes("window_start", WINDOW_HOURS * 60 - 1)
    days = explode(sequence(utc.date("window_start"), utc.date(last_minute)))
    return windows.select("country", days.alias("date")).distinct()
