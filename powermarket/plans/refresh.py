"""Run the end-to-end daily pipeline, from fetched responses to a tested star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from powermarket.plans import bronze, file_load, gold, silver, star_schema
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.sources.lake import Lake
from powermarket.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Results of a full refresh. ``test_failures`` holds failure counts keyed by table.column.test."""

    feeds: list[silver.FeedReport]
    gold_rows: dict[str, int]
    n_count_mismatches: int
    test_failures: dict[str, int]


@dataclass(frozen=True)
class UpdateReport:
    """Results of an incremental run: ledger run number, refreshed country-day count and data quality results."""

    run_no: int
    n_country_days: int
    n_count_mismatches: int
    test_failures: dict[str, int]


def full_refresh(
    lake: Lake,
    warehouse: Warehouse,
    production_types: DataFrame,
    responses: DataFrame | None = None,
    listing: DataFrame | None = None,
) -> RefreshReport:
    """Land new input in bronze, then rebuild every downstream table from the full bronze store.

    Bad files, row count mismatches and failed tests are reported without failing the run. Landing is
    idempotent and each downstream stage overwrites its tables from the previous stage, so rerunning
    the job recovers from an interruption at any point.
    """
    bronze.land(lake, responses, listing)
    feed_reports = silver.rebuild_silver(
        lake, bronze.read_landed_files(lake), production_types
    )
    gold_row_counts = gold.rebuild_gold(
        lake, lake.prices.read(), lake.generation.read()
    )
    star_schema.load_gold(lake, warehouse)
    n_mismatches, test_failures = run_concurrently(
        lake.spark,
        lambda: star_schema.reconcile_load(lake, warehouse)
        .filter("NOT matches")
        .count(),
        lambda: _build_and_test(warehouse),
    )
    return RefreshReport(feed_reports, gold_row_counts, n_mismatches, test_failures)


def incremental_run(
    lake: Lake,
    warehouse: Warehouse,
    production_types: DataFrame,
    responses: DataFrame | None = None,
    listing: DataFrame | None = None,
) -> UpdateReport:
    """Land new input, propagate only the affected country-days through every layer, and test the marts.

    The result matches a :func:`full_refresh` of the same store, so a replaced file's rows are deleted from
    every layer unless another file also contains them. A file is marked as done only once its rows reach
    the marts, so rerunning the job recovers from an interruption at any point.
    """
    counts = {"n_country_days": 0, "n_count_mismatches": 0}

    def update_warehouse(affected_days: CountryDays, run_no: int) -> None:
        reconciled = star_schema.update(lake, warehouse, affected_days, run_no)
        counts.update(
            n_country_days=affected_days.days.count(),
            n_count_mismatches=reconciled.filter("NOT matches").count(),
        )

    if not all(warehouse.has(name) for name in star_schema.MARTS):
        # Bootstrap a new warehouse from the current gold tables, even if they are empty.
        star_schema.load_gold(lake, warehouse)
        star_schema.build(warehouse)
    bronze.land(lake, responses, listing)
    run_no = file_load.load_changed_files(
        lake, production_types, pass_on=update_warehouse
    )
    return UpdateReport(
        run_no, **counts, test_failures=star_schema.report_data_tests(warehouse)
    )


def _build_and_test(warehouse: Warehouse) -> dict[str, int]:
    star_schema.build(warehouse)
    return star_schema.report_data_tests(warehouse)
