"""Publish gold to the warehouse: export, load, reconcile, then build and test the star schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from powermarket.functions.frames import union_by_name
from powermarket.operators import marts, quality
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.plans.silver import FeedReport
from powermarket.sources.filesystem import escape_glob
from powermarket.sources.lake import Lake
from powermarket.sources.table import Table
from powermarket.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS = ("dim_country", "dim_date", "fct_hourly_market", "fct_daily_summary")

LAYER_HOPS = (
    quality.Hop("prices", "parsed_prices", one_to_one=False),
    quality.Hop("generation", "parsed_generation", one_to_one=False),
    quality.Hop("hourly_market", "prices", one_to_one=True),
    quality.Hop("daily_summary", "hourly_market", one_to_one=False),
    quality.Hop("fct_hourly_market", "hourly_market", one_to_one=True),
    quality.Hop("fct_daily_summary", "daily_summary", one_to_one=True),
)

_MAX_LOGGED_MISMATCHES = 20


def load_gold(lake: Lake, warehouse: Warehouse) -> None:
    """Export both gold tables as plain Parquet, and load those files as the warehouse's raw tables.

    The export is not partitioned, so that each file holds every column and any loader can read it.
    """

    def export_and_load(name: str, table: Table) -> None:
        export_dir = f"{lake.export}/{name}"
        table.read().write.mode("overwrite").parquet(export_dir)
        warehouse.store(
            name, lake.spark.read.schema(table.schema).parquet(escape_glob(export_dir))
        )

    run_concurrently(
        lake.spark,
        *(
            partial(export_and_load, name, table)
            for name, table in _gold_tables(lake).items()
        ),
    )


def reconcile_load(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Reconcile row counts by country between each gold table and its raw table. Save and return the result."""
    counts = union_by_name(
        quality.reconcile_by_country(name, table.read(), warehouse.table(name))
        for name, table in _gold_tables(lake).items()
    )
    return _save_reconciliation(warehouse, "load_reconciliation", counts)


def build(warehouse: Warehouse) -> None:
    """Create the staging views over the raw tables, and materialize the two dimension and two fact tables."""
    market, daily = _create_staging_views(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("dim_country", marts.dim_country(market)),
        lambda: warehouse.store(
            "dim_date", marts.dim_date(marts.get_observed_dates(market, daily))
        ),
        lambda: warehouse.store("fct_hourly_market", marts.fct_hourly_market(market)),
        lambda: warehouse.store("fct_daily_summary", marts.fct_daily_summary(daily)),
    )


def update(
    lake: Lake, warehouse: Warehouse, affected_days: CountryDays, run_no: int
) -> DataFrame:
    """Propagate the affected gold country-days, including deletes, through the export and raw tables to the marts.

    Return the saved row count reconciliation between gold and the raw tables for those days.
    """
    fact_builders = {
        "hourly_market": lambda raw: marts.fct_hourly_market(
            marts.stg_hourly_market(raw)
        ),
        "daily_summary": lambda raw: marts.fct_daily_summary(
            marts.stg_daily_summary(raw)
        ),
    }

    def read_affected_days(table: Table) -> DataFrame:
        return affected_days.select(
            table.read(table.partitions_of(affected_days.dated_for(table)))
        )

    def overwrite_affected_days(name: str, replacement: DataFrame) -> None:
        warehouse.rewrite_around(
            name,
            affected_days.dated_for(warehouse.dated(name)),
            lambda stored: affected_days.swap(stored, replacement),
        )

    def sync_table(name: str, table: Table) -> DataFrame:
        export_dir = f"{lake.export}/changes/run={run_no}/{name}"
        gold_rows = read_affected_days(table)
        gold_rows.hint("rebalance").write.mode("overwrite").parquet(export_dir)
        overwrite_affected_days(
            name, lake.spark.read.schema(table.schema).parquet(escape_glob(export_dir))
        )
        loaded_rows = read_affected_days(warehouse.dated(name))
        overwrite_affected_days(f"fct_{name}", fact_builders[name](loaded_rows))
        return quality.reconcile_by_country(name, gold_rows, loaded_rows)

    counts = run_concurrently(
        lake.spark,
        *(
            partial(sync_table, name, table)
            for name, table in _gold_tables(lake).items()
        ),
    )
    # The daily table covers every country-day in the hourly table, so it is enough to build both dimensions.
    _, daily = _create_staging_views(warehouse)
    return run_concurrently(
        lake.spark,
        lambda: _save_reconciliation(
            warehouse, "load_reconciliation", union_by_name(counts)
        ),
        lambda: warehouse.store("dim_country", marts.dim_country(daily)),
        lambda: warehouse.store(
            "dim_date", marts.dim_date(daily.select("date_day").distinct())
        ),
    )[0]


def run_data_tests(warehouse: Warehouse) -> DataFrame:
    """Run every declared data test on the stored marts and return the failure counts."""
    return quality.run_tests({name: warehouse.table(name) for name in MARTS})


def report_data_tests(warehouse: Warehouse) -> dict[str, int]:
    """Run the data tests and log the results. Return failure counts keyed by table.column.test."""
    results = run_data_tests(warehouse).collect()
    failures = {
        f"{row.table_name}.{row.column_name}.{row.test_name}": row.failures
        for row in results
    }
    for test, n_failures in failures.items():
        log.log(
            logging.WARNING if n_failures else logging.INFO,
            "data test %s: %d failures",
            test,
            n_failures,
        )
    return failures


def reconcile_layers(
    lake: Lake, warehouse: Warehouse, feed_reports: list[FeedReport]
) -> DataFrame:
    """Reconcile each table's row count with its source, from silver to the facts. Save and return the result."""
    lake_tables = {
        "prices": lake.prices,
        "generation": lake.generation,
        **_gold_tables(lake),
    }
    tables = {name: table.read() for name, table in lake_tables.items()}
    tables |= {
        name: warehouse.table(name)
        for name in ("fct_hourly_market", "fct_daily_summary")
    }
    parsed_counts = {
        f"parsed_{report.kind}": report.n_points for report in feed_reports
    }
    return _save_reconciliation(
        warehouse,
        "layer_reconciliation",
        quality.reconcile_hops(tables, parsed_counts, LAYER_HOPS),
    )


def _create_staging_views(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    warehouse.define_view("stg_hourly_market", "hourly_market", marts.STG_HOURLY_MARKET)
    warehouse.define_view("stg_daily_summary", "daily_summary", marts.STG_DAILY_SUMMARY)
    return warehouse.table("stg_hourly_market"), warehouse.table("stg_daily_summary")


def _save_reconciliation(
    warehouse: Warehouse, name: str, reconciliation: DataFrame
) -> DataFrame:
    """Save a reconciliation as a named table, and log its mismatches."""
    warehouse.store(name, reconciliation)
    stored = warehouse.table(name)
    if mismatches := stored.filter(~col("matches")).take(_MAX_LOGGED_MISMATCHES):
        log.error(
            "row counts do not match, see %s.%s: %s",
            warehouse.database,
            name,
            mismatches,
        )
    return stored


def _gold_tables(lake: Lake) -> dict[str, Table]:
    return {"hourly_market": lake.hourly_market, "daily_summary": lake.daily_summary}
