"""Star schema over the gold layer: two staging views, two dimensions and two fact tables with natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayname,
    dayofmonth,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)

from powermarket import codes, schemas
from powermarket.functions import utc
from powermarket.functions.columns import lookup
from powermarket.functions.frames import union_by_name

MARKET_MEASURES = schemas.HOURLY_MARKET.names[2:]
DAILY_MEASURES = schemas.DAILY_SUMMARY.names[2:]

# The staging models are SQL select lists, so that they can also be stored as views.
STG_HOURLY_MARKET = [
    "country",
    "datetime_utc",
    f"{utc.date_sql('datetime_utc')} AS date_day",
    *MARKET_MEASURES,
]
STG_DAILY_SUMMARY = ["country", "`date` AS date_day", *DAILY_MEASURES]


def stg_hourly_market(hourly_market: DataFrame) -> DataFrame:
    """Stage the gold market table, adding the UTC date of each row."""
    return hourly_market.selectExpr(STG_HOURLY_MARKET)


def stg_daily_summary(daily_summary: DataFrame) -> DataFrame:
    """Stage the gold daily table, renaming ``date`` to ``date_day`` to match the date dimension."""
    return daily_summary.selectExpr(STG_DAILY_SUMMARY)


def dim_country(staged_market: DataFrame) -> DataFrame:
    """Build the country dimension: each country in the market data with its display name."""
    name = coalesce(lookup(codes.COUNTRY_NAMES, "country"), "country")
    return staged_market.select("country").distinct().withColumn("country_name", name)


def get_observed_dates(staged_market: DataFrame, staged_daily: DataFrame) -> DataFrame:
    """Return the distinct dates in either staging view. Days without data are not filled in."""
    return (
        staged_market.select("date_day")
        .union(staged_daily.select("date_day"))
        .distinct()
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """Build the date dimension with the calendar attributes of each ``date_day``."""
    day = col("date_day")
    return dates.select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        dayname(day).alias("day_name"),
        coalesce(utc.is_weekend(day), lit(False)).alias("is_weekend"),
    )


def fct_hourly_market(staged_market: DataFrame) -> DataFrame:
    """Build the market fact table: one row per staged row, with key columns first and the UTC hour added."""
    hour = utc.hour_of_day("datetime_utc").alias("hour_of_day")
    return staged_market.select(
        "country", "date_day", "datetime_utc", hour, *MARKET_MEASURES
    )


def fct_daily_summary(staged_daily: DataFrame) -> DataFrame:
    """Build the daily fact table: one row per country and day."""
    return staged_daily.select("country", "date_day", *DAILY_MEASURES)


def diff_daily_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily fact table.

    Each country-day is labelled inserted, deleted, updated or kept, and has its measures from ``after``.
    """
    measures = struct(*DAILY_MEASURES)
    snapshots = union_by_name(
        [before.withColumn("old", measures), after.withColumn("new", measures)]
    )
    paired = snapshots.groupBy("country", "date_day").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("kept")
    )
    return paired.select(
        "country", "date_day", change_type.alias("change_type"), "new.*"
    )
