"""Model tests covering degenerate inputs and data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, when

from powermarket.functions import utc
from powermarket.models import (
    forecasting,
    imputation,
    linear,
    regions,
    regression,
    robust,
    shapes,
)
from powermarket.operators import gold, renewables, silver
from powermarket.queries.derived import Derived
from tests.support import dense
from tests.support.compare import assert_same_rows
from tests.support.tables import at, create_dataframe, hourly_prices

SHARE_PRICE_SCHEMA = "country string, renewable_share_pct double, price_eur_mwh double"


def test_renewable_codes_override_production_type_flags(spark, production_types):
    rows = [
        ("NL", None, "B14", 30.0),
        ("NL", None, "B16", 60.0),
        ("NL", None, "B25", 10.0),
    ]
    points_df = create_dataframe(
        spark,
        rows,
        "country string, datetime_utc timestamp, psr_type string, quantity_mw double",
    )
    for codes, share in ((None, 60), ({"B14", "B25"}, 40), (set(), 0)):
        mix_df = gold.compute_generation_mix(
            silver.build_silver_generation(points_df, production_types, codes)
        )
        assert_same_rows(mix_df, [("NL", None, 100, share, share)])


def test_least_squares_fit_handles_constant_share_or_price(spark):
    rows = [
        ("line", 25.0, 40.0),
        ("line", 75.0, -10.0),
        ("line", None, 9.0),
        ("no share", None, 1.0),
    ]
    rows += [("one share", 0.1, price) for price in (1.0, 2.0, 4.0)]
    rows += [("one price", share, 0.1) for share in (1.0, 2.0, 4.0)]
    expected = [
        ("line", 2, -1, 65, 1),
        ("one share", 3, None, None, None),
        ("one price", 3, 0, 0.1, 1),
    ]
    assert_same_rows(
        renewables.fit_price_effect(create_dataframe(spark, rows, SHARE_PRICE_SCHEMA)),
        expected,
    )


def test_robust_fit_converges_when_most_rows_are_outliers(spark):
    rng = np.random.default_rng(0)
    groups = {
        f"{size} rows, noise {noise}, draw {draw}": (
            rng.choice(1000, size, replace=False) / 10,
            (rng.standard_cauchy(size) * noise).round(2),
        )
        for size in (3, 4, 7, 40)
        for noise in (0, 30, 2000)
        for draw in range(3)
    }
    rows = [
        (name, *pair)
        for name, (x, y) in groups.items()
        for pair in zip(x, y, strict=True)
    ]
    rows += [
        ("two shares", 1.0, 1.0),
        ("two shares", 2.0, 2.0),
        ("two shares", 2.0, 3.0),
    ]
    losses_df = robust.fit_robust_share_effect(
        create_dataframe(spark, rows, SHARE_PRICE_SCHEMA)
    ).select("country", "loss")
    assert_same_rows(
        losses_df,
        [(name, dense.minimize_huber_loss(*xy)) for name, xy in groups.items()],
        tolerance=1e-8,
    )


def test_adjusted_effect_controls_for_day_and_hour_fixed_effects(spark):
    rng = np.random.default_rng(0)
    hours = np.flatnonzero(np.arange(24 * 600) % 7)
    fixed_effects = (
        rng.normal(0, 30, 600)[hours // 24] + rng.normal(0, 30, 24)[hours % 24]
    )
    shares = {
        "varied": fixed_effects + rng.normal(0, 1, len(hours)),
        "explained": fixed_effects,
    }
    rows = [
        (country, int(hour), share, 5 * fixed_effect - 2 * share)
        for country in shares
        for hour, share, fixed_effect in zip(
            hours, shares[country], fixed_effects, strict=True
        )
    ]
    market_df = create_dataframe(
        spark,
        rows,
        "country string, hour bigint, renewable_share_pct double, price_eur_mwh double",
    )
    actual_df = regression.fit_adjusted_share_effect(
        market_df.withColumn("hour_utc", utc.from_epoch_hour("hour"))
    )
    assert_same_rows(
        actual_df, [("varied", len(hours), -2), ("explained", len(hours), None)]
    )


def test_regions_are_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample([f"C{i:03}" for i in range(200)], 200)
    spokes = [f"S{i}" for i in range(5)]
    edges = [*zip(chain, chain[1:], strict=False), *((spoke, "Z") for spoke in spokes)]
    actual_df = regions.find_price_regions(
        create_dataframe(
            spark,
            [(name,) for name in (*chain, *spokes, "Z", "alone")],
            "country string",
        ),
        create_dataframe(
            spark, map(sorted, edges), "country_a string, country_b string"
        ),
    )
    expected = [
        (name, "C000", 200, 1 if name in (chain[0], chain[-1]) else 2) for name in chain
    ]
    expected += [
        *((spoke, "S0", 6, 1) for spoke in spokes),
        ("Z", "S0", 6, 5),
        ("alone", "alone", 1, 0),
    ]
    assert_same_rows(actual_df, expected)


def build_peak_profile(
    peak_hour: int, baseline: float = 0.0, height: float = 1.0
) -> list[float]:
    return [baseline + height * (hour == peak_hour) for hour in range(24)]


def test_shape_clustering_is_invariant_to_offset_and_scale(spark):
    profiles = {f"noon {n}": build_peak_profile(12, n * 0.7, n + 0.3) for n in range(5)}
    profiles |= {
        "dusk": build_peak_profile(18),
        "flat": [3.0] * 24,
        "short": build_peak_profile(5)[:23],
    }
    assignments = {
        row.country: row
        for row in shapes.cluster_daily_shapes(hourly_prices(spark, profiles)).collect()
    }
    assert set(assignments) == set(profiles) - {"flat", "short"}
    assert len({row.cluster_id for row in assignments.values()}) == 2
    assert all(row.distance == pytest.approx(0) for row in assignments.values())


def test_rare_near_duplicate_shapes_leave_no_empty_clusters(spark):
    near_duplicates = [
        [*build_peak_profile(12, height=100)[:23], cents / 100] for cents in (1, 2, 3)
    ]
    prices = build_peak_profile(12) * 300 + [
        price for profile in near_duplicates for price in profile
    ]
    cluster_sizes = (
        shapes.cluster_daily_shapes(hourly_prices(spark, {"NL": prices}))
        .groupBy("cluster_id")
        .count()
        .collect()
    )
    assert sorted(row["count"] for row in cluster_sizes) == [1, 1, 1, 300]


def test_forecast_has_no_lookahead_leakage_and_handles_unseen_country(spark):
    rng = np.random.default_rng(0)
    series = {
        "NL": rng.normal(50, 20, 480).tolist(),
        "new": [None] * 384 + rng.normal(9, 5, 96).tolist(),
    }
    hourly_df = hourly_prices(spark, series)
    forecast_day = at("2024-01-18T00:00")
    perturbed_df = hourly_df.withColumn(
        "price_eur_mwh",
        when(col("hour_utc") < forecast_day, col("price_eur_mwh")).otherwise(-5.0),
    )

    def collect_forecast(df):
        forecasts_df = forecasting.forecast_prices(df).filter(
            utc.date("hour_utc") == forecast_day.date()
        )
        return (
            forecasts_df.select("country", "hour_utc", "predicted_price")
            .dropna()
            .toArrow()
        )

    original_forecast = collect_forecast(hourly_df)
    assert original_forecast.num_rows == 48
    assert_same_rows(collect_forecast(perturbed_df), original_forecast)


def test_forecast_falls_back_to_previous_day_without_training_data(spark):
    hourly_df = hourly_prices(spark, {"NL": [7.0] + [None] * 23 + [-9.0]})
    assert_same_rows(
        forecasting.forecast_prices(hourly_df).drop("hour_utc"), [("NL", -9, 7, 7)]
    )
    assert_same_rows(
        forecasting.forecast_negative_price_risk(hourly_df).drop("hour_utc"),
        [("NL", True, 0.5)],
    )


def test_next_day_forecast_matches_backtest_on_first_test_day(spark):
    hourly_df = hourly_prices(
        spark, {"NL": np.random.default_rng(0).normal(20, 20, 480).tolist()}
    )
    first_test_day = at("2024-01-17T00:00")
    backtest_df = forecasting.forecast_prices(hourly_df).join(
        forecasting.forecast_negative_price_risk(hourly_df), ["country", "hour_utc"]
    )
    expected_df = backtest_df.filter(
        utc.date("hour_utc") == first_test_day.date()
    ).drop("actual_price", "is_negative")
    next_day_forecast = forecasting.forecast_next_day_prices(
        hourly_df.filter(col("hour_utc") < first_test_day)
    ).toArrow()
    assert next_day_forecast.num_rows == 24
    assert_same_rows(next_day_forecast, expected_df, tolerance=1e-6)


def test_imputation_does_not_leak_held_out_generation(spark, sample_dir):
    market_df = Derived(spark, sample_dir).resampled_market
    is_training_day = dayofmonth(utc.date("hour_utc")) % 5 != 0
    masked_df = market_df.withColumn(
        "renewable_share_pct", when(is_training_day, col("renewable_share_pct"))
    )
    assert_same_rows(
        *(
            imputation.impute_shares(df).drop("actual_share")
            for df in (masked_df, market_df)
        )
    )


def test_iterative_fits_converge_or_raise_convergence_error(spark):
    train_df = spark.range(2000).selectExpr(
        "id % 20 - 9.5D AS x", "2 * x + IF(id % 97 = 0, 500, 0) AS y"
    )
    (prediction,) = (
        spark.sql("SELECT 1.0 AS x")
        .select(linear.fit_median_regression(train_df, ["x"], col("y")))
        .first()
    )
    assert prediction == pytest.approx(2, abs=0.2)
    with pytest.raises(linear.ConvergenceError):
        linear.fit_median_regression(train_df, ["x"], col("y"), max_passes=1)
    with pytest.raises(linear.ConvergenceError):
        linear.fit_logistic_regression(train_df, ["x"], col("y") > 3, max_passes=2)
