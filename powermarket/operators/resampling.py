"""Resampling and alignment of time series with different resolutions.

All inputs must have one value per key, as produced by :mod:`powermarket.operators.versions`.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from powermarket.functions import exact, utc
from powermarket.functions.columns import struct_of
from powermarket.functions.frames import union_by_name
from powermarket.operators import gold, silver, timeline

HOUR_KEY = ["country", "hour_utc"]


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Compute the mean price per country and UTC hour."""
    with_hour = prices.withColumn("hour_utc", utc.truncate_to_hour("datetime_utc"))
    return with_hour.groupBy(HOUR_KEY).agg(
        exact.mean("price_eur_mwh").alias("price_eur_mwh")
    )


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Compute mean and peak power per country, UTC hour and type. The mean equals the hour's energy in MWh.

    With one value per key, an hour has only a few rows per type, so partitioning by country and hour is safe.
    Summing across types or joining with hourly prices then needs no further shuffle.
    """
    with_hour = generation.withColumn(
        "hour_utc", utc.truncate_to_hour("datetime_utc")
    ).repartition(*HOUR_KEY)
    return with_hour.groupBy(*HOUR_KEY, "psr_type").agg(
        exact.mean("quantity_mw").alias("quantity_mw"),
        F.max("quantity_mw").alias("peak_mw"),
    )


def hourly_mix(generation: DataFrame, production_types: DataFrame) -> DataFrame:
    """Compute total power, renewable power and renewable share per country and UTC hour."""
    return gold.compute_generation_mix(
        silver.with_type_attributes(hourly_generation(generation), production_types),
        "hour_utc",
    )


def resampled_market(
    prices: DataFrame, generation: DataFrame, production_types: DataFrame
) -> DataFrame:
    """Full outer join prices and generation mix at hourly grain, so all countries are weighted equally."""
    return hourly_prices(prices).join(
        hourly_mix(generation, production_types), HOUR_KEY, "full"
    )


def filter_by_hours(points: DataFrame, hours: DataFrame) -> DataFrame:
    """Keep the points whose country and UTC hour appear in ``hours``."""
    return points.withColumn("hour_utc", utc.truncate_to_hour("datetime_utc")).join(
        hours, HOUR_KEY, "left_semi"
    )


def asof_join_mix(
    prices: DataFrame, mix: DataFrame, max_age_minutes: int = 60
) -> DataFrame:
    """Join each price to the latest mix at or before it that is less than ``max_age_minutes`` old."""
    mix_struct = struct_of(
        mix_utc="datetime_utc",
        total_generation_mw="total_generation_mw",
        renewable_share_pct="renewable_share_pct",
    )
    events = union_by_name(
        [
            prices.select(silver.PRICE_ROW),
            mix.select("country", "datetime_utc", mix_struct.alias("mix")),
        ]
    )

    def forward_fill_mix(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(
            "latest", last("mix", ignorenulls=True).over(running_window)
        )

    lookback = max_age_minutes * utc.MICROS_PER_MINUTE
    filled = timeline.apply_blocked_window(
        events, ["country"], unix_micros("datetime_utc"), forward_fill_mix, lookback
    )
    is_fresh = utc.add_minutes("latest.mix_utc", max_age_minutes) > col("datetime_utc")
    return (
        filled.filter(col("mix").isNull())
        .withColumn("latest", when(is_fresh, col("latest")))
        .select(*silver.PRICE_ROW, "latest.*")
    )


def forward_fill_grid(
    prices: DataFrame, step_minutes: int = 15, max_age_minutes: int = 24 * 60
) -> DataFrame:
    """Forward-fill prices onto a regular time grid, up to each country's last timestamp.

    A price is carried forward until the next one, for less than ``max_age_minutes``.
    """
    step = step_minutes * utc.MICROS_PER_MINUTE
    max_age = max_age_minutes * utc.MICROS_PER_MINUTE
    micros = unix_micros("datetime_utc")

    def add_next_timestamp(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_micros", lead("position").over(window))

    intervals = timeline.apply_blocked_window(
        prices, ["country"], micros, add_next_timestamp, after=max_age
    )
    last_timestamps = prices.groupBy("country").agg(F.max(micros).alias("last_micros"))

    fill_start = micros + pmod(-micros, lit(step))
    fill_end = least(col("next_micros") - 1, micros + (max_age - 1), "last_micros")
    grid_micros = when(
        fill_start <= fill_end, sequence(fill_start, fill_end, lit(step))
    )
    return (
        intervals.join(last_timestamps, "country")
        .withColumn("mark", explode(grid_micros))
        .select(
            "country",
            timestamp_micros("mark").alias("datetime_utc"),
            "price_eur_mwh",
            col("datetime_utc").alias("source_utc"),
            (col("mark") > micros).alias("is_filled"),
        )
    )
