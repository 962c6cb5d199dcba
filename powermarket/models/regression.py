"""Least-squares models of the hourly price, one per country.

No task has to load a country's full history. Each block of days is reduced to its Gram matrix (X'X),
Spark sums those matrices, and only the resulting small system is solved per country.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from powermarket.functions import utc
from powermarket.operators.renewables import drop_missing_price_or_share
from powermarket.operators.resampling import HOUR_KEY
from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_DAYS = 256

# Minimum residual sum of squares of the share, after removing fixed effects, needed to estimate a slope.
_VARIATION_TOLERANCE = 1e-6

# Term names derived from data are prefixed so that they cannot collide with the built-in term names.
_ONE = "one"
_PRICE = "price"
_SHARE = "share"
_TYPE = "type:"
_HOUR = "hour:"


def fit_production_type_effects(
    hourly_prices: DataFrame, hourly_generation: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate the effect of one gigawatt of each production type on a country's hourly price.

    Uses ridge regression on unscaled gigawatts with an unpenalised intercept. A production type that
    is missing for an hour is treated as zero.
    """

    def build_design_matrix(block: pd.DataFrame) -> pd.DataFrame:
        gigawatts = (
            block.pivot(index="hour", columns="psr_type", values="quantity_mw").fillna(
                0.0
            )
            / 1000
        )
        price = block.groupby("hour")["price_eur_mwh"].first()
        return gigawatts.add_prefix(_TYPE).assign(**{_PRICE: price})

    def solve(gram: pd.DataFrame) -> pd.DataFrame:
        type_terms = [term for term in gram if term.startswith(_TYPE)]
        n_hours = gram.at[_ONE, _ONE]
        means = gram[_ONE] / n_hours
        centred = gram - n_hours * np.outer(means, means)
        ridge = centred.loc[type_terms, type_terms] + penalty * np.eye(len(type_terms))
        coefficients = np.linalg.solve(ridge, centred.loc[type_terms, _PRICE])
        return pd.DataFrame(
            {
                "psr_type": [term.removeprefix(_TYPE) for term in type_terms],
                "coefficient": coefficients,
                "intercept": means[_PRICE] - means[type_terms] @ coefficients,
                "n_hours": round(n_hours),
            }
        )

    hourly_df = hourly_generation.join(hourly_prices.hint("merge"), HOUR_KEY)
    hourly_df = hourly_df.select(*HOUR_KEY, "psr_type", "quantity_mw", "price_eur_mwh")
    return _fit_per_country(
        hourly_df,
        build_design_matrix,
        solve,
        "psr_type string, coefficient double, intercept double, n_hours bigint",
    )


def fit_adjusted_share_effect(resampled_market: DataFrame) -> DataFrame:
    """Estimate the slope of price on renewable share with date and hour-of-day fixed effects.

    Demeaning by day removes the date effects exactly, even for incomplete days. The 24 hour-of-day
    dummies are then projected out (the Frisch-Waugh-Lovell theorem).
    """

    def build_design_matrix(block: pd.DataFrame) -> pd.DataFrame:
        terms = pd.get_dummies(block["hour"] % 24, dtype=float).add_prefix(_HOUR)
        terms = terms.assign(
            **{_SHARE: block["renewable_share_pct"], _PRICE: block["price_eur_mwh"]}
        )
        return terms - terms.groupby(block["hour"] // 24).transform("mean")

    def solve(gram: pd.DataFrame) -> pd.DataFrame:
        hour_terms = [term for term in gram if term.startswith(_HOUR)]
        share_price_terms = [_SHARE, _PRICE]
        inverse = np.linalg.pinv(
            gram.loc[hour_terms, hour_terms].to_numpy(), rcond=1e-11, hermitian=True
        )
        explained = (
            gram.loc[_SHARE, hour_terms].to_numpy()
            @ inverse
            @ gram.loc[hour_terms, share_price_terms].to_numpy()
        )
        variation, covariation = (
            gram.loc[_SHARE, share_price_terms].to_numpy() - explained
        )
        slope = covariation / variation if variation >= _VARIATION_TOLERANCE else None
        return pd.DataFrame({"n_hours": [round(gram.at[_ONE, _ONE])], "slope": [slope]})

    hourly_df = drop_missing_price_or_share(resampled_market).select(
        *HOUR_KEY, "price_eur_mwh", "renewable_share_pct"
    )
    return _fit_per_country(
        hourly_df, build_design_matrix, solve, "n_hours bigint, slope double"
    )


def _fit_per_country(
    hourly_df: DataFrame,
    build_design_matrix: Callable[[pd.DataFrame], pd.DataFrame],
    solve: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: str,
) -> DataFrame:
    """Compute the Gram matrix of each block's design matrix, sum them per country and apply ``solve``."""

    def compute_gram_matrix(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        terms = build_design_matrix(block).assign(**{_ONE: 1.0})
        names = terms.columns.to_numpy()
        matrix = terms.to_numpy()
        return pd.DataFrame(
            {
                "country": key[0],
                "row": np.repeat(names, len(names)),
                "column": np.tile(names, len(names)),
                "product": (matrix.T @ matrix).ravel(),
            }
        )

    def solve_country(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        gram = entries.pivot(index="row", columns="column", values="product").fillna(
            0.0
        )
        return solve(gram).assign(country=key[0])

    return (
        hourly_df.withColumn("hour", utc.to_epoch_hour("hour_utc"))
        .drop("hour_utc")
        .groupBy("country", floor(col("hour") / (_BLOCK_DAYS * utc.HOURS_PER_DAY)))
        .applyInPandas(
            compute_gram_matrix,
            "country string, row string, column string, product double",
        )
        .groupBy("country", "row", "column")
        .agg(F.sum("product").alias("product"))
        .groupBy("country")
        .applyInPandas(solve_country, f"country string, {result_schema}")
    )
