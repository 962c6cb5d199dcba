"""Find when power is cheapest and calculate the savings from load shifting."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from powermarket.functions import exact, utc
from powermarket.operators import quantiles, silver, timeline


def cheapest_hours(prices: DataFrame, k: int = 3) -> DataFrame:
    """Return each country's ``k`` UTC hours of the day with the lowest mean price. Ties go to the earlier hour."""
    hourly_averages = (
        silver.drop_null_prices(prices)
        .groupBy("country", utc.hour_of_day("datetime_utc").alias("hour_of_day"))
        .agg(
            exact.mean("price_eur_mwh").alias("avg_price_eur_mwh"),
            count("*").alias("n_prices"),
        )
    )
    by_price = Window.partitionBy("country").orderBy("avg_price_eur_mwh", "hour_of_day")
    return hourly_averages.withColumn("price_rank", row_number().over(by_price)).filter(
        col("price_rank") <= k
    )


def compute_day_type_profile(prices: DataFrame) -> DataFrame:
    """Compute the mean price and exact quantiles per country, day type (weekday or weekend) and UTC hour."""
    group_keys = ["country", "is_weekend", "hour_of_day"]
    labelled = silver.drop_null_prices(prices).withColumns(
        {
            "is_weekend": utc.is_weekend(utc.date("datetime_utc")),
            "hour_of_day": utc.hour_of_day("datetime_utc"),
        }
    )
    quantile_levels = {"p10_price": 0.1, "median_price": 0.5, "p90_price": 0.9}
    stats = quantiles.describe(labelled, group_keys, "price_eur_mwh", quantile_levels)
    return stats.withColumnsRenamed({"n": "n_prices", "mean": "avg_price_eur_mwh"})


def find_cheapest_window(hourly_prices: DataFrame, hours: int = 4) -> DataFrame:
    """Find the cheapest window of ``hours`` consecutive priced hours per country and day.

    A window belongs to the day it starts on and may cross midnight. Ties go to the earliest window.
    """

    def add_window_price(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        frame = time_window.rangeBetween(Window.currentRow, hours - 1)
        window_price = exact.mean_of_ticks(
            F.sum(exact.ticks("price_eur_mwh")).over(frame), lit(hours)
        )
        return df.withColumn(
            "window_price", when(count("*").over(frame) == hours, window_price)
        )

    epoch_hour = utc.to_epoch_hour("hour_utc")
    windows = timeline.apply_blocked_window(
        hourly_prices, ["country"], epoch_hour, add_window_price, after=hours - 1
    )
    candidate = when(
        isnotnull("window_price"),
        struct("window_price", col("hour_utc").alias("start_utc")),
    )
    return (
        windows.groupBy("country", utc.date("hour_utc").alias("date_day"))
        .agg(
            F.min(candidate).alias("best"),
            exact.mean("price_eur_mwh").alias("day_price"),
        )
        .filter(col("best").isNotNull())
        .select(
            "country", "date_day", "best.start_utc", "best.window_price", "day_price"
        )
    )


def compute_flexible_savings(hourly_prices: DataFrame, hours: int = 6) -> DataFrame:
    """Compute monthly savings per country from running 1 MW in each day's cheapest ``hours`` hours.

    The baseline spreads the same energy evenly over the day. Only days with all 24 prices are included.
    """
    price_ticks = exact.ticks("price_eur_mwh")
    lowest_prices = F.slice(sort_array(collect_list(price_ticks)), 1, hours)
    daily_costs = (
        hourly_prices.groupBy("country", utc.date("hour_utc").alias("day"))
        .agg(
            count("*").alias("n_hours"),
            aggregate(lowest_prices, lit(0.0), lambda acc, x: acc + x).alias(
                "flexible"
            ),
            (F.sum(price_ticks) * hours / utc.HOURS_PER_DAY).alias("flat"),
        )
        .filter(col("n_hours") == utc.HOURS_PER_DAY)
    )
    saving = greatest(col("flat") - col("flexible"), lit(0.0))
    return daily_costs.groupBy(
        "country", trunc("day", "month").alias("month_start")
    ).agg(
        count("*").alias("n_days"),
        (F.sum("flexible") / exact.TICKS_PER_UNIT).alias("flexible_cost_eur"),
        (F.sum("flat") / exact.TICKS_PER_UNIT).alias("flat_cost_eur"),
        (F.sum(saving) / exact.TICKS_PER_UNIT).alias("saving_eur"),
    )


def greenest_hour_premium(resampled_market: DataFrame) -> DataFrame:
    """Compute the price premium and renewable share gain of the greenest hour over the cheapest, per country and day.

    The greenest hour has the highest renewable share. Ties for either hour go to the earliest.
    """
    price = col("price_eur_mwh").alias("price")
    share = col("renewable_share_pct").alias("share")
    hour = utc.hour_of_day("hour_utc").alias("hour")
    daily_extremes = (
        resampled_market.filter(
            isnotnull("price_eur_mwh") & isnotnull("renewable_share_pct")
        )
        .groupBy("country", utc.date("hour_utc").alias("date_day"))
        .agg(
            F.min(struct(price, hour, share)).alias("cheapest"),
            F.min(struct(-col("renewable_share_pct"), hour, price, share)).alias(
                "greenest"
            ),
        )
    )
    return daily_extremes.select(
        "country",
        "date_day",
        col("cheapest.hour").alias("cheapest_hour"),
        col("greenest.hour").alias("greenest_hour"),
        exact.difference("greenest.price", "cheapest.price").alias("premium_eur_mwh"),
        exact.difference("greenest.share", "cheapest.share").alias("share_gain_pct"),
    )
