"""Serve the dashboard from the stored marts, without rebuilding tables or truncating results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from powermarket.operators import dashboard
from powermarket.sources.warehouse import Warehouse

PANELS = ("countries", "kpis", "charts", "daily")


@dataclass(frozen=True)
class Panels:
    """Dashboard panels for one view. Fact table partitions are pruned to the view's date range."""

    warehouse: Warehouse
    view: dashboard.ViewFilter

    def countries(self) -> DataFrame:
        """Return the available countries, sorted by code."""
        return dashboard.get_country_options(self.warehouse.table("dim_country"))

    def kpis(self) -> DataFrame:
        """Return the three KPIs, and whether each panel has data."""
        return dashboard.compute_kpis(self._market, self._daily, self.view)

    def charts(self) -> DataFrame:
        """Return the price and renewable share series, sorted by timestamp."""
        return dashboard.get_market_series(self._market, self.view)

    def daily(self) -> DataFrame:
        """Return the daily report with display labels as column names, sorted by date."""
        return dashboard.build_daily_report(self._daily, self.view, labelled=True)

    def items(self) -> DataFrame:
        """Return all four panels as one long-format table."""
        return dashboard.build_view_items(
            self.warehouse.table("dim_country"), self._market, self._daily, self.view
        )

    @property
    def _market(self) -> DataFrame:
        return self.warehouse.table("fct_hourly_market", self.view.first_day)

    @property
    def _daily(self) -> DataFrame:
        return self.warehouse.table("fct_daily_summary", self.view.first_day)
