"""Gold tables: prices joined with the generation mix, and their aggregates over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, floor, when

from powermarket.functions import exact, utc
from powermarket.functions.columns import ColumnOrName, as_column
from powermarket.operators.silver import PRICE_ROW, drop_null_prices


def renewable_quantity(quantity: ColumnOrName) -> Column:
    """Return ``quantity`` for renewable production types and zero otherwise."""
    return when(col("is_renewable"), as_column(quantity)).otherwise(0.0)


def renewable_share(renewable: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the renewable percentage rounded to one decimal, or null if the total is not positive.

    The result is not clamped: pumping is reported as negative output and can push it outside 0 to 100.
    """
    return F.round(exact.percentage(renewable, total), 1)


def compute_generation_mix(
    generation: DataFrame, time_column: str = "datetime_utc"
) -> DataFrame:
    """Compute total generation, renewable generation and the renewable share per country and timestamp."""
    return (
        generation.groupBy("country", time_column)
        .agg(
            exact.total("quantity_mw").alias("total_generation_mw"),
            exact.total(renewable_quantity("quantity_mw")).alias(
                "renewable_generation_mw"
            ),
        )
        .withColumn(
            "renewable_share_pct",
            renewable_share("renewable_generation_mw", "total_generation_mw"),
        )
    )


def hourly_market(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Left-join prices to the generation mix on country and exact timestamp.

    The result keeps the price feed's resolution, which may be finer than an hour; see
    :mod:`powermarket.operators.resampling` for hourly resampling. Generation is aggregated before
    the join, so each price matches at most one row.
    """
    # The date is redundant in the join key, but it forces a shuffle between the aggregation and the join.
    # Spark's skew handling needs that shuffle to split a timestamp with many restated prices.
    day = utc.date("datetime_utc")
    dated_prices = prices.select(PRICE_ROW).withColumn("date", day)
    dated_mix = compute_generation_mix(generation).withColumn("date", day)
    # Both sides grow with history, so avoid a broadcast join even if the compressed files are small.
    return dated_prices.join(
        dated_mix.hint("merge"), ["country", "datetime_utc", "date"], "left"
    ).drop("date")


def daily_summary(market: DataFrame) -> DataFrame:
    """Compute price statistics and the mean renewable share per country and UTC date.

    Market rows are weighted equally, and the share is the mean of the already rounded shares.
    """
    price = col("price_eur_mwh")
    return market.groupBy("country", utc.date("datetime_utc").alias("date")).agg(
        F.round(exact.mean(price), 2).alias("avg_price_eur_mwh"),
        F.round(F.min(price), 2).alias("min_price_eur_mwh"),
        F.round(F.max(price), 2).alias("max_price_eur_mwh"),
        exact.rounded_stddev(price, 2).alias("price_volatility"),
        F.round(exact.mean("renewable_share_pct"), 1).alias("avg_renewable_share_pct"),
    )


def window_starts(
    timestamp: ColumnOrName, length_hours: int, slide_hours: int
) -> Column:
    """Return an array of the start times of all sliding windows that contain ``timestamp``."""
    if length_hours % slide_hours:
        raise ValueError("a window's length must be a multiple of its slide")
    latest_start = floor(utc.to_epoch_hour(timestamp) / slide_hours) * slide_hours
    return array(
        *(
            utc.from_epoch_hour(latest_start - offset)
            for offset in range(0, length_hours, slide_hours)
        )
    )


def price_windows(prices: DataFrame, length_hours: int, slide_hours: int) -> DataFrame:
    """Compute price statistics per country over sliding windows aligned to UTC midnight."""
    price = col("price_eur_mwh")
    starts = explode(window_starts("datetime_utc", length_hours, slide_hours))
    return (
        drop_null_prices(prices)
        .withColumn("window_start", starts)
        .groupBy("country", "window_start")
        .agg(
            count("*").alias("n_prices"),
            count_if(price < 0).alias("n_negative"),
            exact.mean(price).alias("avg_price_eur_mwh"),
            F.min(price).alias("min_price_eur_mwh"),
            F.max(price).alias("max_price_eur_mwh"),
        )
    )
