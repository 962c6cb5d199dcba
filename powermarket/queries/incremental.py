"""Incremental queries that update tables without a full rebuild.

Queries with a ``cutoff`` run in two batches: data that arrived before the cutoff, then the rest.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from powermarket import codes
from powermarket.functions import utc
from powermarket.functions.frames import broadcast_if_small
from powermarket.operators import marts, silver, versions
from powermarket.plans import backfill, bronze, file_load, gold, refresh, upsert
from powermarket.plans.country_days import CountryDays
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import create_application_scratch
from powermarket.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def silver_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest parsed prices, upsert the bronze price files, and return the merge report."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    upsert.upsert_prices(lake, inputs.price_points, merge_no=1)
    upsert.upsert_price_files(lake, inputs.bronze_files, merge_no=2)
    return versions.build_merge_report(lake.current_prices.read(), merge_no=2)


def silver_upsert_generation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert new generation points, rewriting only the affected partitions, and return the merge report."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    history, updates = _split_at_cutoff(inputs.generation_points, "landed_at", cutoff)
    upsert.upsert_generation(lake, history, inputs.production_types, merge_no=1)
    upsert.upsert_generation(lake, updates, inputs.production_types, merge_no=2)
    return versions.build_merge_report(lake.current_generation.read(), merge_no=2)


def incremental_file_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Ingest responses into bronze, load only new or modified files, and return the second run's ledger report."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for responses in _split_at_cutoff(inputs.feed_responses, "fetched_at", cutoff):
        bronze.land(lake, responses)
        run_no = file_load.load_changed_files(
            lake, inputs.production_types, with_gold=False
        )
    return file_load.build_ledger_report(lake, run_no)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh gold only for the country-days affected by new points, and return the daily summary."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for points in _split_at_cutoff(
        silver.union_feeds(inputs.price_points, inputs.generation_points),
        "landed_at",
        cutoff,
    ):
        gold.add_points(lake, points, inputs.production_types)
    return CountryDays.touched_by(lake, create_application_scratch(spark), points).flag(
        lake.daily_summary.read(), "refreshed"
    )


def daily_incremental_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the incremental daily job, including marts and data tests, and diff the daily fact table between runs."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    for responses in _split_at_cutoff(inputs.feed_responses, "fetched_at", cutoff):
        refresh.incremental_run(lake, warehouse, inputs.production_types, responses)
        snapshots.append(
            create_application_scratch(spark).keep(warehouse.table("fct_daily_summary"))
        )
    return marts.diff_daily_snapshots(*snapshots)


def feed_range_backfill(
    spark: SparkSession,
    data_dir: str,
    kind: str = codes.PRICES,
    first_day: date = date(2023, 4, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill one feed from its raw files over a date range, and report daily point counts before and after."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    existing_points = (
        inputs.price_points if kind == codes.PRICES else inputs.generation_points
    )
    lake.points(kind).overwrite(existing_points)
    files = backfill.backfill(lake, inputs.bronze_files, kind, first_day, last_day)
    return backfill.build_backfill_report(
        files, existing_points, lake.points(kind).read(), kind
    )


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price version with its validity interval (SCD Type 2) for point-in-time lookups."""
    return versions.build_price_history(Inputs(spark, data_dir).price_points)


def prices_known_at(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the prices as of ``moment``, indicating whether each has since been revised."""
    points = Inputs(spark, data_dir).price_points
    keys_as_of = versions.summarize_price_keys(points).filter(
        col("valid_from") <= utc.instant(moment)
    )
    key_summary = create_application_scratch(spark).keep(keys_as_of)
    # Revisions are rare, so compute the full history only for revised keys.
    revised_keys = broadcast_if_small(
        key_summary.filter("is_revised").select(versions.PRICE_KEY)
    )
    history = versions.build_price_history(
        points.join(revised_keys, versions.PRICE_KEY, "left_semi")
    )
    return versions.get_versions_as_of(history, moment).unionByName(
        versions.build_unrevised_history(key_summary)
    )


def _split_at_cutoff(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(time_column) < utc.instant(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
