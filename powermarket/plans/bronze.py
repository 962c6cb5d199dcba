"""Fetch raw payloads and land them in the bronze store."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from powermarket import codes
from powermarket.functions.frames import broadcast_if_small, union_by_name
from powermarket.operators import landing
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.provider import Provider
from powermarket.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)


def fetch(inputs: Inputs, provider: Provider, feed_days: DataFrame) -> dict[str, int]:
    """Fetch ``feed_days``, append the responses to ``feed_responses`` and return their counts by outcome."""
    observation = Observation()
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in codes.OUTCOMES
    )
    responses = provider.fetch(feed_days).observe(observation, *counts)
    responses.write.mode("append").parquet(inputs.path("feed_responses"))
    log.info("fetches by outcome: %s", observation.get)
    return observation.get


def land(
    lake: Lake, responses: DataFrame | None = None, listing: DataFrame | None = None
) -> None:
    """Upsert fetched ``responses`` and the files in a directory ``listing`` into bronze, keyed by path.

    Payloads are stored unmodified. The latest fetch of a path replaces the stored version, and other
    paths are unaffected. Landing is idempotent and independent of input order.
    """
    incoming_dfs = []
    if responses is not None:
        incoming_dfs.append(landing.responses_as_files(responses))
    if listing is not None:
        incoming_dfs.append(landing.listing_as_files(listing))
    if incoming_dfs:
        _upsert_files(lake, union_by_name(incoming_dfs))


def read_landed_files(lake: Lake) -> DataFrame:
    """Recover any interrupted write, then read all files in the bronze store."""
    lake.files.recover()
    return lake.files.read()


def _upsert_files(lake: Lake, files: DataFrame) -> None:
    """Append new paths, and rewrite only the feed-day partitions in which a file is replaced.

    The latest versions are selected from metadata alone, so a new payload is shuffled only once, to its partition.
    """
    table = lake.files
    table.recover()
    with temporary_scratch(lake.spark) as scratch:
        metadata = scratch.keep(files.drop("content"))
        classified = scratch.keep(
            landing.classify_landings(
                metadata, table.read(table.partitions_of(metadata))
            )
        )

        def get_landing_keys(condition: str) -> DataFrame:
            return broadcast_if_small(
                classified.filter(condition).select(landing.LANDING_KEY)
            )

        def apply_replacements(stored: DataFrame) -> DataFrame:
            update_keys = get_landing_keys("effect = 'replaces'")
            return stored.join(update_keys, "path", "left_anti").unionByName(
                landing.filter_by_landings(files, update_keys, "left_semi")
            )

        if table.exists():
            table.rewrite(
                table.partitions_of(classified.filter("effect = 'replaces'")),
                apply_replacements,
            )
        table.append(
            landing.filter_by_landings(
                files, get_landing_keys("effect != 'adds'"), "left_anti"
            )
        )
