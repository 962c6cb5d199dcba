"""Dashboard queries: two charts, a daily table and three KPIs."""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    transform,
    unix_date,
    unix_micros,
    when,
)

from powermarket.functions import exact, utc
from powermarket.functions.frames import union_by_name
from powermarket.operators.marts import DAILY_MEASURES

DEFAULT_DAYS = 14
MAX_DAYS = 30

# Display labels for the columns of the daily table.
DAILY_LABELS = {
    "country": "Country",
    "date_day": "Date",
    "avg_price_eur_mwh": "Avg price",
    "min_price_eur_mwh": "Min price",
    "max_price_eur_mwh": "Max price",
    "price_volatility": "Volatility",
    "avg_renewable_share_pct": "Avg renewable %",
}

# Maps each KPI to the column it averages. Volatility is a mean of daily values, not a pooled standard deviation.
_KPI_SOURCE_COLUMNS = {
    "avg_price_eur_mwh": "price_eur_mwh",
    "avg_renewable_share_pct": "renewable_share_pct",
    "avg_volatility": "price_volatility",
}

_CHART_COLUMNS = ("price_eur_mwh", "renewable_share_pct")

# Partial aggregates for the KPIs, at timestamp grain and at daily grain.
_TIMESTAMP_SUM_COLUMNS = (
    "n_rows",
    *(
        f"avg_{column}_{suffix}"
        for column in _CHART_COLUMNS
        for suffix in ("ticks", "count")
    ),
)
_DAILY_SUM_COLUMNS = ("avg_volatility_ticks", "avg_volatility_count")

_ALL_COUNTRIES = "all"


@dataclass(frozen=True)
class ViewFilter:
    """Dashboard filters: the selected countries (None for all) and the lookback in days from ``now``."""

    countries: Collection[str] | None = None
    days: int = DEFAULT_DAYS
    now: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not 1 <= self.days <= MAX_DAYS:
            raise ValueError(f"days must be from 1 to {MAX_DAYS}, not {self.days}")

    @property
    def first_instant(self) -> Column:
        """The start timestamp of the charts."""
        return utc.add_minutes(
            utc.instant(self.now), -self.days * utc.HOURS_PER_DAY * 60
        )

    @property
    def first_day(self) -> Column:
        """The start date of the daily table. That day is included in full."""
        return utc.date(self.first_instant)

    @property
    def chooses_any(self) -> bool:
        """Whether the country selection is non-empty."""
        return self.countries is None or bool(self.countries)

    @property
    def shows_country(self) -> Column:
        """A predicate matching rows for the selected countries."""
        return (
            lit(True)
            if self.countries is None
            else col("country").isin(list(self.countries))
        )


def get_country_options(dim_country: DataFrame) -> DataFrame:
    """Return the selectable countries, sorted by code."""
    return dim_country.orderBy("country")


def filter_market(market: DataFrame, view: ViewFilter) -> DataFrame:
    """Filter market rows by ``view``. There is no upper time bound, so tomorrow's day-ahead prices are included."""
    filtered = market.filter(
        view.shows_country & (col("datetime_utc") >= view.first_instant)
    )
    return filtered.select(
        "country", "datetime_utc", "price_eur_mwh", "renewable_share_pct"
    )


def filter_daily(daily: DataFrame, view: ViewFilter) -> DataFrame:
    """Filter the daily fact table by ``view``."""
    return daily.filter(view.shows_country & (col("date_day") >= view.first_day))


def get_market_series(market: DataFrame, view: ViewFilter) -> DataFrame:
    """Return the price and renewable share series for the two charts, sorted by time."""
    return filter_market(market, view).orderBy("datetime_utc", "country")


def build_daily_report(
    daily: DataFrame, view: ViewFilter, labelled: bool = False
) -> DataFrame:
    """Build the daily table sorted by date, using display labels as column names if ``labelled``."""
    ordered = filter_daily(daily, view).orderBy("date_day", "country")
    return ordered.withColumnsRenamed(DAILY_LABELS) if labelled else ordered


def compute_kpis(market: DataFrame, daily: DataFrame, view: ViewFilter) -> DataFrame:
    """Return one row with the three KPIs across the selected countries and flags for which panels have data."""
    combined = union_by_name(
        [
            filter_market(market, view),
            filter_daily(daily, view).select("date_day", "price_volatility"),
        ]
    )
    return combined.agg(
        *(
            F.round(exact.mean(column), 1).alias(name)
            for name, column in _KPI_SOURCE_COLUMNS.items()
        ),
        (count("datetime_utc") > 0).alias("has_prices"),
        (count("renewable_share_pct") > 0).alias("has_shares"),
        (count("date_day") > 0).alias("has_daily"),
    )


def build_view_items(
    countries: DataFrame, market: DataFrame, daily: DataFrame, view: ViewFilter
) -> DataFrame:
    """Return a view's contents in long format, with one row per country option and per measure value.

    Rows with null values are retained. If no country is selected, only the country options are returned.
    """

    def unpivot_panel(
        panel: str, df: DataFrame, keys: list[str], measures: Collection[str]
    ) -> DataFrame:
        return df.unpivot(
            keys, list(measures), "measure_name", "measure_value"
        ).withColumn("panel", lit(panel))

    charts = unpivot_panel(
        "charts",
        filter_market(market, view),
        ["country", "datetime_utc"],
        _CHART_COLUMNS,
    )
    table = unpivot_panel(
        "daily", filter_daily(daily, view), ["country", "date_day"], DAILY_MEASURES
    )
    kpis = unpivot_panel(
        "kpis", compute_kpis(market, daily, view), [], _KPI_SOURCE_COLUMNS
    )
    panels = union_by_name(
        [union_by_name([charts, table]).join(countries, "country", "left"), kpis]
    )
    items = union_by_name(
        [
            countries.withColumn("panel", lit("countries")),
            panels.filter(lit(view.chooses_any)),
        ]
    )
    return items.select(
        "panel",
        "country",
        "country_name",
        "datetime_utc",
        "date_day",
        "measure_name",
        "measure_value",
    )


def compute_market_totals(market: DataFrame, daily: DataFrame) -> DataFrame:
    """Pre-aggregate KPI sums and counts by scope, day and timestamp. Daily volatility rows have a null ``instant``.

    A scope is one country or all countries, so the default view costs no more than a single-country view.
    """
    dated_market = market.withColumn("day", utc.to_epoch_day("datetime_utc"))
    volatilities = daily.select(
        "country", unix_date("date_day").alias("day"), "price_volatility"
    )
    return (
        union_by_name([dated_market, volatilities])
        .filter(col("day").isNotNull())
        .withColumn(
            "scope", explode(array(_country_scope(col("country")), lit(_ALL_COUNTRIES)))
        )
        .groupBy("scope", "day", col("datetime_utc").alias("instant"))
        .agg(
            count("datetime_utc").alias("n_rows"),
            *(
                F.sum(exact.ticks(column)).alias(f"{name}_ticks")
                for name, column in _KPI_SOURCE_COLUMNS.items()
            ),
            *(
                count(column).alias(f"{name}_count")
                for name, column in _KPI_SOURCE_COLUMNS.items()
            ),
        )
    )


def compute_request_kpis(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the KPIs for a batch of view requests, each as of its request time.

    ``totals`` is the output of :func:`compute_market_totals`, ideally materialised. Each request and scope
    needs three lookups regardless of range length: the partial first day, the full days and the partial
    last day. Running totals reset daily and are never subtracted, so prices outside the requested range
    cannot affect the precision of its KPIs.
    """
    selected_scopes = transform(array_distinct("countries"), _country_scope)
    days_back = coalesce("days_back", lit(DEFAULT_DAYS)).cast("long")
    ranges = requests.filter(days_back >= 0).select(
        "request_id",
        utc.add_minutes("requested_at", -days_back * utc.HOURS_PER_DAY * 60).alias(
            "first"
        ),
        col("requested_at").alias("last"),
        explode(coalesce(selected_scopes, lit([_ALL_COUNTRIES]))).alias("scope"),
    )
    means = (
        F.round(
            exact.mean_of_ticks(F.sum(f"{name}_ticks"), F.sum(f"{name}_count")), 1
        ).alias(name)
        for name in _KPI_SOURCE_COLUMNS
    )
    partial_sums = union_by_name(
        [
            requests.select("request_id"),
            _sum_boundary_days(ranges, totals),
            _sum_full_days(ranges, totals),
        ]
    )
    return partial_sums.groupBy("request_id").agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), *means
    )


def _country_scope(country: Column) -> Column:
    """Return a country's scope key, prefixed so that it cannot collide with the all-countries key."""
    return concat(lit("="), country)


def _sum_boundary_days(ranges: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum each range's partial first and last days using backward and forward running totals."""
    is_single_timestamp = col("first") == col("last")
    directions = when(is_single_timestamp, lit([1])).otherwise(lit([-1, 1]))
    endpoints = ranges.select("*", explode(directions).alias("direction"))
    endpoints = endpoints.withColumn(
        "instant", when(col("direction") < 0, col("first")).otherwise(col("last"))
    )
    timestamp_totals = totals.filter(isnotnull("instant")).withColumn(
        "direction", explode(lit([-1, 1]))
    )

    day_window = Window.partitionBy("scope", "day", "direction").orderBy("turn")
    timestamp_window = day_window.rangeBetween(Window.currentRow, Window.currentRow)
    running_totals = {
        name: when(is_single_timestamp, F.sum(name).over(timestamp_window)).otherwise(
            F.sum(name).over(day_window)
        )
        for name in _TIMESTAMP_SUM_COLUMNS
    }
    return (
        union_by_name([endpoints, timestamp_totals])
        .withColumns(
            {
                "day": utc.to_epoch_day("instant"),
                "turn": col("direction") * unix_micros("instant"),
            }
        )
        .withColumns(running_totals)
        .filter(isnotnull("request_id"))
        .select("request_id", *_TIMESTAMP_SUM_COLUMNS)
    )


def _sum_full_days(ranges: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum each range's interior days, and its volatility over all days. Identical date spans are summed once."""
    span_key = ["scope", "first_day", "last_day"]
    ranges = ranges.withColumns(
        {"first_day": utc.to_epoch_day("first"), "last_day": utc.to_epoch_day("last")}
    )
    daily_totals = totals.groupBy("scope", "day").agg(
        *(
            F.sum(name).alias(name)
            for name in (*_TIMESTAMP_SUM_COLUMNS, *_DAILY_SUM_COLUMNS)
        )
    )
    is_interior_day = ~col("day").isin(col("first_day"), col("last_day"))
    span_totals = (
        ranges.select(span_key)
        .distinct()
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .join(daily_totals.hint("merge"), ["scope", "day"])
        .groupBy(span_key)
        .agg(
            *(
                F.sum(when(is_interior_day, col(name))).alias(name)
                for name in _TIMESTAMP_SUM_COLUMNS
            ),
            *(F.sum(name).alias(name) for name in _DAILY_SUM_COLUMNS),
        )
    )
    return (
        ranges.select("request_id", *span_key)
        .join(span_totals.hint("merge"), span_key)
        .drop(*span_key)
    )
