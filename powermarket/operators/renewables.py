"""Analysis of the relationship between generation mix and price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    floor,
    least,
    lit,
    regr_slope,
    trunc,
    try_divide,
    var_pop,
    when,
    year,
)

from powermarket.functions import exact, utc
from powermarket.functions.columns import clamp
from powermarket.functions.frames import drop_null_rows
from powermarket.operators import silver
from powermarket.operators.resampling import HOUR_KEY

BAND_WIDTH = 10


def drop_missing_price_or_share(market: DataFrame) -> DataFrame:
    """Drop market rows with a null price or renewable share."""
    return drop_null_rows(market, ["price_eur_mwh", "renewable_share_pct"])


def fit_price_effect(market: DataFrame) -> DataFrame:
    """Fit an OLS regression of price on renewable share per country; the fit is null if the share is constant."""
    price = col("price_eur_mwh")
    share = col("renewable_share_pct")
    share_varies = F.max(share) > F.min(share)
    price_varies = F.max(price) > F.min(price)
    slope = when(price_varies, regr_slope(price, share)).otherwise(0.0)
    r_squared = try_divide(slope * covar_pop(price, share), var_pop(price))
    return (
        drop_missing_price_or_share(market)
        .groupBy("country")
        .agg(
            count("*").alias("n"),
            when(share_varies, slope).alias("slope"),
            when(share_varies, exact.mean(price) - slope * exact.mean(share)).alias(
                "intercept"
            ),
            when(share_varies, least(when(price_varies, r_squared), lit(1.0))).alias(
                "r2"
            ),
        )
    )


def aggregate_price_by_band(market: DataFrame) -> DataFrame:
    """Compute mean price and percentage of negative prices per country and 10-point renewable share band."""
    price = col("price_eur_mwh")
    band = floor(col("renewable_share_pct") / BAND_WIDTH)
    band_start = clamp(band, 0, 100 // BAND_WIDTH - 1) * BAND_WIDTH
    return (
        drop_missing_price_or_share(market)
        .groupBy("country", band_start.cast("int").alias("band_start"))
        .agg(
            count("*").alias("n_prices"),
            exact.mean(price).alias("avg_price_eur_mwh"),
            (count_if(price < 0) * 100 / count("*")).alias("negative_pct"),
        )
    )


def compute_monthly_energy(
    hourly_generation: DataFrame, production_types: DataFrame
) -> DataFrame:
    """Compute energy, peak power and share of total energy per country, month and production type."""
    month = trunc(utc.date("hour_utc"), "month").alias("month_start")
    monthly = hourly_generation.groupBy("country", month, "psr_type").agg(
        count("*").alias("n_hours"),
        F.sum(exact.ticks("quantity_mw")).alias("energy"),
        F.max("peak_mw").alias("peak_mw"),
    )
    total_energy = F.sum("energy").over(Window.partitionBy("country", "month_start"))
    return silver.with_type_attributes(monthly, production_types).select(
        "country",
        "month_start",
        "psr_type",
        "psr_type_name",
        "n_hours",
        (col("energy") / exact.TICKS_PER_UNIT).alias("energy_mwh"),
        "peak_mw",
        when(total_energy > 0, col("energy") * 100 / total_energy).alias("mix_pct"),
    )


def compute_capture_prices(
    hourly_prices: DataFrame, hourly_generation: DataFrame
) -> DataFrame:
    """Compare the generation-weighted price with the mean price of the same hours, per country, year and type."""
    power = col("quantity_mw")
    price = col("price_eur_mwh")
    energy = col("energy_mwh")
    base_price = col("base_price")
    yearly = (
        hourly_generation.join(hourly_prices.hint("merge"), HOUR_KEY)
        .groupBy("country", year(utc.date("hour_utc")).alias("year"), "psr_type")
        .agg(
            exact.total(power).alias("energy_mwh"),
            F.sum(power * price).alias("value_eur"),
            exact.mean(price).alias("base_price"),
        )
    )
    capture_price = when(energy > 0, col("value_eur") / energy)
    return yearly.select(
        "country",
        "year",
        "psr_type",
        energy,
        "value_eur",
        capture_price.alias("capture_price"),
        base_price,
        when(base_price > 0, capture_price / base_price).alias("capture_rate"),
    )
