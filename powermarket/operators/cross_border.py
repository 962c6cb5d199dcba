"""Cross-border price comparisons."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sqrt,
    struct,
    unix_date,
    when,
)

from powermarket.functions import exact, utc
from powermarket.operators import silver
from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_KEY = ["country_a", "country_b"]

# Sums over a pair's common days: day count, days within the maximum gap, both prices, their squares and
# product, and their absolute difference. Prices are in whole cents so that the sums are exact.
_SUM_COLUMNS = ["n_days", "n_close", "a", "b", "aa", "bb", "ab", "distance"]
_SUMS_SCHEMA = ", ".join(
    [f"{name} string" for name in PAIR_KEY]
    + [f"{name} double" for name in _SUM_COLUMNS]
)
_BLOCK_DAYS = 512


def cheapest_country(hourly_prices: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive country for each hour with prices from at least two countries.

    Ties are broken by the smallest country code.
    """
    price = col("price_eur_mwh")
    hourly_stats = hourly_prices.groupBy("hour_utc").agg(
        count("*").alias("n_countries"),
        F.min(struct(price, "country")).country.alias("cheapest_country"),
        F.min(price).alias("min_price_eur_mwh"),
        F.min(struct(-price, "country")).country.alias("dearest_country"),
        F.max(price).alias("max_price_eur_mwh"),
    )
    spread = exact.difference("max_price_eur_mwh", "min_price_eur_mwh")
    return hourly_stats.where(col("n_countries") >= 2).withColumn(
        "spread_eur_mwh", spread
    )


def compute_daily_prices(prices: DataFrame) -> DataFrame:
    """Compute the mean price per country and UTC day, rounded to the cent."""
    return (
        silver.drop_null_prices(prices)
        .groupBy("country", utc.date("datetime_utc").alias("date_day"))
        .agg(F.round(exact.mean("price_eur_mwh"), 2).alias("avg_price_eur_mwh"))
    )


def compute_price_spreads(daily: DataFrame, n_tiles: int = 4) -> DataFrame:
    """Compute the mean spreads and correlation of daily prices for each country pair with a day in common."""
    n, a, b = col("n_days"), col("a"), col("b")
    scaled_var_a = n * col("aa") - a * a
    scaled_var_b = n * col("bb") - b * b
    correlation = (n * col("ab") - a * b) / sqrt(scaled_var_a * scaled_var_b)
    return _compute_pair_sums(daily, 0.0, n_tiles).select(
        *PAIR_KEY,
        n.cast("long"),
        ((a - b) / (n * 100)).alias("avg_spread"),
        (col("distance") / (n * 100)).alias("avg_abs_spread"),
        when((scaled_var_a > 0) & (scaled_var_b > 0), correlation).alias("correlation"),
    )


def find_coupled_pairs(
    daily: DataFrame, max_gap_eur: float = 10.0, min_days: int = 3, n_tiles: int = 4
) -> DataFrame:
    """Return the pairs whose daily prices are within ``max_gap_eur`` on at least two thirds of their common days."""
    n = col("n_days")
    sums = _compute_pair_sums(daily, max_gap_eur, n_tiles)
    return sums.where((n >= min_days) & (col("n_close") * 3 >= n * 2)).select(PAIR_KEY)


def _compute_pair_sums(daily: DataFrame, max_gap_eur: float, n_tiles: int) -> DataFrame:
    """Compute sums over the common days of each country pair.

    A self-join on the day would produce a row per pair and day. Instead, the country-by-day matrix is
    partitioned into ``n_tiles`` groups of countries and into blocks of days. Each task compares two tiles
    in memory and returns partial sums, so individual price pairs are never materialised as rows.
    """
    max_gap_cents = round(max_gap_eur * 100)
    tiled_prices = daily.select(
        "country",
        unix_date("date_day").alias("day"),
        rint(col("avg_price_eur_mwh") * 100).alias("cents"),
        pmod(F.hash("country"), lit(n_tiles)).alias("tile"),
        explode(lit(list(range(n_tiles)))).alias("partner_tile"),
    )
    tile_pairs = tiled_prices.groupBy(
        floor(col("day") / _BLOCK_DAYS),
        least("tile", "partner_tile"),
        greatest("tile", "partner_tile"),
    )
    partial_sums = tile_pairs.applyInPandas(
        lambda block: _compare_tiles(block, max_gap_cents), _SUMS_SCHEMA
    )
    return partial_sums.groupBy(PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _compare_tiles(block: pd.DataFrame, max_gap_cents: int) -> pd.DataFrame:
    """Compute partial sums, pairing each country with those in its partner tile that sort after it."""
    countries, first_idx, row_idx = np.unique(
        block["country"], return_index=True, return_inverse=True
    )
    days, col_idx = np.unique(block["day"], return_inverse=True)
    tile = block["tile"].to_numpy()[first_idx]
    partner_tile = block["partner_tile"].to_numpy()[first_idx]
    price_matrix = np.full((len(countries), len(days)), np.nan)
    price_matrix[row_idx, col_idx] = block["cents"]

    pairs, sums = [], []
    for i in range(len(countries)):
        partner_idx = i + 1 + np.flatnonzero(tile[i + 1 :] == partner_tile[i])
        pairs.append(np.column_stack([np.full(len(partner_idx), i), partner_idx]))
        sums.append(
            _compute_row_pair_sums(
                price_matrix[i], price_matrix[partner_idx], max_gap_cents
            )
        )

    pair_keys = pd.DataFrame(countries[np.concatenate(pairs)], columns=PAIR_KEY)
    result = pair_keys.join(pd.DataFrame(np.concatenate(sums), columns=_SUM_COLUMNS))
    return result[result["n_days"] > 0]


def _compute_row_pair_sums(
    prices: np.ndarray, partner_prices: np.ndarray, max_gap_cents: int
) -> np.ndarray:
    """Return one row of sums for each row of ``partner_prices``. NaN marks a day with no price."""
    has_price = ~np.isnan(prices)
    prices = prices[has_price]
    partner_prices = partner_prices[:, has_price]
    is_common_day = ~np.isnan(partner_prices)
    a = prices * is_common_day
    b = np.nan_to_num(partner_prices)
    abs_diff = np.abs(a - b)
    terms = (
        is_common_day,
        is_common_day & (abs_diff <= max_gap_cents),
        a,
        b,
        a * a,
        b * b,
        a * b,
        abs_diff,
    )
    return np.column_stack([term.sum(axis=1) for term in terms])
