"""Build the gold tables from silver, in full or incrementally by country-day."""

from pyspark.sql import DataFrame

from powermarket.operators import gold
from powermarket.plans import silver
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import temporary_scratch


def rebuild_gold(
    lake: Lake, prices: DataFrame, generation: DataFrame
) -> dict[str, int]:
    """Overwrite both gold tables from silver prices and generation; return the row count written to each."""
    n_market = lake.hourly_market.overwrite(gold.hourly_market(prices, generation))
    n_daily = lake.daily_summary.overwrite(
        gold.daily_summary(lake.hourly_market.read())
    )
    return {"hourly_market": n_market, "daily_summary": n_daily}


def refresh_gold_from_silver(lake: Lake, affected_days: CountryDays) -> None:
    """Recompute the affected country-days in both gold tables from the current silver tables."""
    with temporary_scratch(lake.spark) as scratch:
        market = scratch.keep(
            gold.hourly_market(
                affected_days.read(lake.prices), affected_days.read(lake.generation)
            )
        )
        daily = gold.daily_summary(market)
        run_concurrently(
            lake.spark,
            lambda: affected_days.write(lake.hourly_market, market),
            lambda: lake.daily_summary.rewrite_around(
                affected_days.days, lambda stored: affected_days.swap(stored, daily)
            ),
        )


def add_points(lake: Lake, points: DataFrame, production_types: DataFrame) -> None:
    """Append new, late-arriving or revised points of both feeds to silver, and refresh the affected gold days.

    Days are refreshed even if silver already contains their points, so a rerun can recover from
    a failure between the silver and gold writes.
    """
    with temporary_scratch(lake.spark) as scratch:
        affected_days = CountryDays.touched_by(lake, scratch, points)
        silver.append_points(lake, points, affected_days, production_types)
        refresh_gold_from_silver(lake, affected_days)
