"""Approximate aggregates from small, mergeable sketches, for histories too large to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    year,
)

from powermarket.functions import utc
from powermarket.operators import silver

# Guarantees a rank error of at most 1 in 1,000.
_QUANTILE_ACCURACY = 1_000

# Gives a rank error of about 0.35 percent, using at most 20 KB per sketch.
_KLL_SIZE = 800

# 2 ** 16 registers: a standard error of 0.4 percent, and exact counts for small sets.
_HLL_LOG_REGISTERS = 16


def estimate_yearly_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per country and UTC year."""
    quantiles = {"p05_price": 0.05, "p50_price": 0.5, "p95_price": 0.95}
    estimates = percentile_approx(
        "price_eur_mwh", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        silver.drop_null_prices(prices)
        .groupBy("country", year(utc.date("datetime_utc")).alias("year"))
        .agg(
            count("*").alias("n_prices"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def output_sketches(generation: DataFrame) -> DataFrame:
    """Build a KLL sketch of generation quantities per country, production type and UTC year."""
    return generation.groupBy(
        "country", "psr_type", year(utc.date("datetime_utc")).alias("year")
    ).agg(
        count("*").alias("n_points"),
        kll_sketch_agg_double("quantity_mw", _KLL_SIZE).alias("sketch"),
    )


def estimate_duration_curves(
    sketches: DataFrame, time_pcts: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Merge yearly sketches to estimate the output reached for each percentage of time, per country and type."""
    ranks = lit([(100 - time_pct) / 100 for time_pct in time_pcts])
    levels = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", _KLL_SIZE), ranks
    )
    curves = sketches.groupBy("country", "psr_type").agg(
        F.sum("n_points").alias("n_points"),
        map_from_arrays(lit(list(time_pcts)), levels).alias("curve"),
    )
    points = curves.select("*", explode("curve").alias("time_pct", "level_mw"))
    return points.select("country", "psr_type", "time_pct", "n_points", "level_mw")


def estimate_duplicates(points: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys and distinct rows per feed and country.

    Total rows minus distinct rows gives duplicates; distinct rows minus distinct keys gives revisions.
    """

    def estimate_distinct(*columns: Column | str) -> Column:
        # The hash skips nulls, so the flag distinguishes a null timestamp from a null value.
        fingerprint = xxhash64(isnull("datetime_utc"), *columns)
        estimate = hll_sketch_estimate(hll_sketch_agg(fingerprint, _HLL_LOG_REGISTERS))
        return least(estimate, count("*"))

    return points.groupBy("kind", "country").agg(
        count("*").alias("n_rows"),
        estimate_distinct("datetime_utc", "psr_type").alias("approx_keys"),
        estimate_distinct("datetime_utc", "psr_type", "point_value").alias(
            "approx_distinct_rows"
        ),
    )
