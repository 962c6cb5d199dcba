"""Queries for the dashboard panels."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from powermarket.functions import utc
from powermarket.operators import dashboard
from powermarket.operators.dashboard import ViewFilter
from powermarket.queries.derived import Derived
from powermarket.sources.scratch import create_application_scratch

# Default filters with a fixed timestamp, for reproducible queries. ViewFilter() uses the current time.
DEFAULT_VIEW = ViewFilter(now=datetime(2024, 4, 2, 12, tzinfo=UTC))


@dataclass(frozen=True)
class _FilteredDerivedTables(Derived):
    """Derives gold only from points on or after the view's first day, so that scans skip older history."""

    view: ViewFilter

    def read(self, table: str) -> DataFrame:
        df = super().read(table)
        if "datetime_utc" not in df.columns:
            return df
        return df.filter(col("datetime_utc") >= utc.start_of_day(self.view.first_day))


def dashboard_market_series(
    spark: SparkSession, data_dir: str, view: ViewFilter = DEFAULT_VIEW
) -> DataFrame:
    """Return the recent price and renewable share series for the two charts, sorted by timestamp."""
    return dashboard.get_market_series(
        _FilteredDerivedTables(spark, data_dir, view).hourly_market, view
    )


def dashboard_daily_report(
    spark: SparkSession,
    data_dir: str,
    view: ViewFilter = DEFAULT_VIEW,
    labelled: bool = False,
) -> DataFrame:
    """Return recent daily price statistics per country, with display labels as column names if ``labelled``."""
    return dashboard.build_daily_report(
        _FilteredDerivedTables(spark, data_dir, view).staged_daily, view, labelled
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, view: ViewFilter = DEFAULT_VIEW
) -> DataFrame:
    """Return mean price, renewable share and daily volatility, and whether each panel has data."""
    tables = _FilteredDerivedTables(spark, data_dir, view)
    return dashboard.compute_kpis(tables.hourly_market, tables.staged_daily, view)


def dashboard_request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three KPIs for all recorded dashboard requests in one batch, using each request's filters."""
    tables = Derived(spark, data_dir)
    totals = create_application_scratch(spark).keep(
        dashboard.compute_market_totals(tables.hourly_market, tables.staged_daily)
    )
    return dashboard.compute_request_kpis(tables.dashboard_requests, totals)
