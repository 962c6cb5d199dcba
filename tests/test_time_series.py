"""Verify that block-partitioned calculations match the results computed over the full series."""

import random
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from powermarket import schemas
from powermarket.functions import utc
from powermarket.operators import (
    cross_border,
    price_patterns,
    quantiles,
    resampling,
    timeline,
    versions,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, create_dataframe, hourly_prices


@pytest.fixture
def positions():
    """Return two series with gaps of varying length, one long consecutive run and negative positions."""
    rng = random.Random(0)
    return {
        name: sorted({*rng.sample(range(-150, 150), 200), *range(40, 90)})
        for name in "ab"
    }


def create_positions_df(spark, positions):
    return create_dataframe(
        spark,
        [(name, pos) for name in positions for pos in positions[name]],
        "series string, at bigint",
    )


@pytest.mark.parametrize(("before", "after"), [(3, 0), (0, 2), (1, 1)])
def test_blocked_window_includes_all_rows_in_frame(spark, positions, before, after):
    def add_rolling_sum(df, window):
        return df.withColumn(
            "total", F.sum("at").over(window.rangeBetween(-before, after))
        )

    result = timeline.apply_blocked_window(
        create_positions_df(spark, positions),
        ["series"],
        col("at"),
        add_rolling_sum,
        before,
        after,
    )
    expected = [
        (
            name,
            position,
            sum(other for other in series if -before <= other - position <= after),
        )
        for name, series in positions.items()
        for position in series
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("block_size", [1, 7, 1024])
def test_consecutive_runs_merge_across_blocks(spark, positions, block_size):
    expected = []
    for name, series in positions.items():
        for _, group in groupby(enumerate(series), lambda pair: pair[1] - pair[0]):
            run = [position for _, position in group]
            expected.append((name, run[0], run[-1], sum(run)))
    result = timeline.find_consecutive_runs(
        create_positions_df(spark, positions),
        ["series"],
        col("at"),
        {"at": F.sum},
        block_size,
    )
    assert_same_rows(result, expected)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [5.0],
        "pair around zero": [-1e9, 3.0],
        "mostly one value": [7.0] * 500 + [-0.0, 0.0, 8.0],
        "all in one bucket": (100 + rng.random(300) / 10).tolist(),
        "wide": (rng.standard_cauchy(1001) * 50).round(1).tolist(),
    }
    df = create_dataframe(
        spark,
        [(name, value) for name in groups for value in [*groups[name], None]],
        "name string, x double",
    )
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "greatest": 1.0}
    expected = [
        (name, len(x), np.mean(x), *np.quantile(x, list(probabilities.values())))
        for name, x in groups.items()
    ]
    assert_same_rows(quantiles.describe(df, ["name"], "x", probabilities), expected)


def test_price_history_tracks_revisions_across_many_days(spark):
    rng = random.Random(0)
    timestamp = at("2024-01-06T00:00")
    hours = sorted(rng.sample(range(4000), 600))
    updates = [
        (timestamp + timedelta(hours=hour), rng.choice([1.0, 1.0, 1.0, 2.0]))
        for hour in hours
    ]
    rows = [
        ("NL", timestamp, price, date(2024, 1, 6), ingested_at)
        for ingested_at, price in updates
    ]
    points = create_dataframe(spark, rows, schemas.PRICE_POINTS)

    version_starts = [
        next(run) for _, run in groupby(updates, lambda update: update[1])
    ]
    version_ends = [ingested_at for ingested_at, _ in version_starts[1:]] + [None]
    expected = [
        ("NL", timestamp, version, price, valid_from, valid_to, valid_to is None)
        for version, ((valid_from, price), valid_to) in enumerate(
            zip(version_starts, version_ends, strict=True), start=1
        )
    ]
    assert_same_rows(versions.build_price_history(points), expected)


def test_spike_requires_nonconstant_baseline_and_abs_z_score_above_three(spark):
    unit_stddev_baseline = [70.1] + [69.1, 71.1] * 12
    series = {
        "exactly three": [*unit_stddev_baseline, 73.1],
        "just over": [*unit_stddev_baseline, 67.09],
        "too short": [*unit_stddev_baseline[:23], 900.0],
        "flat since long": [5.0] + [1 / 7] * 336 + [900.0],
    }
    result = price_patterns.detect_spikes(hourly_prices(spark, series)).drop("hour_utc")
    assert_same_rows(result, [("just over", 67.09, 70.1, 1.0, -3.01)])


def test_outlier_outside_baseline_window_does_not_affect_spike_detection(spark):
    base_prices = np.round(np.random.default_rng(0).standard_t(4, 1500) * 10 + 80, 2)
    # The series start on a block boundary, so these offsets put the outlier at the start, end and middle of a block.
    series = {
        f"at {hour}": np.where(np.arange(len(base_prices)) == hour, 1e10, base_prices)
        for hour in (0, 335, 336, 500)
    }
    expected = []
    for name, values in series.items():
        for hour in range(24, len(values)):
            baseline = values[max(hour - 336, 0) : hour]
            mean = baseline.mean()
            stddev = baseline.std(ddof=1)
            if abs(values[hour] - mean) > 3 * stddev:
                expected.append(
                    (
                        name,
                        hour,
                        values[hour],
                        mean,
                        stddev,
                        (values[hour] - mean) / stddev,
                    )
                )
    result = price_patterns.detect_spikes(
        hourly_prices(spark, series, "1970-01-01T00:00")
    )
    assert_same_rows(
        result.withColumn("hour_utc", utc.to_epoch_hour("hour_utc")), expected
    )


def test_delivery_days_have_23_or_25_hours_at_dst_transitions(spark):
    spring = hourly_prices(spark, {"NL": [1.0] * 24}, "2024-03-30T23:00")
    autumn = hourly_prices(
        spark, {"NL": [1.0] * 25, "BE": [1.0] * 24}, "2023-10-28T22:00"
    )
    result = price_patterns.compute_base_and_peak(spring.union(autumn))
    expected = [
        ("BE", date(2023, 10, 29), 24, False),
        ("NL", date(2023, 10, 29), 25, True),
        ("NL", date(2024, 3, 31), 23, True),
        ("NL", date(2024, 4, 1), 1, False),
    ]
    assert_same_rows(
        result.select("country", "delivery_day", "n_hours", "is_complete"), expected
    )


def test_forward_fill_stops_before_24_hours_and_at_series_end(spark):
    first = at("2024-01-06T00:00")
    last = at("2025-01-06T00:07")
    grid = resampling.forward_fill_grid(
        create_dataframe(spark, [("NL", first, 1.0), ("NL", last, 2.0)], schemas.PRICES)
    )
    assert_same_rows(
        grid,
        [
            ("NL", first + timedelta(minutes=15 * step), 1.0, first, step > 0)
            for step in range(96)
        ],
    )


def test_price_spreads_are_independent_of_tile_count(spark):
    rng = np.random.default_rng(0)
    days = [date(2020, 1, 1) + timedelta(days=40 * step) for step in range(40)]
    prices = {
        country: rng.normal(50, 20, len(days)).round(2) for country in "ABCDEFG"
    } | {"H": np.full(40, 0.1)}
    rows = [
        (country, *pair)
        for country in prices
        for pair in zip(days, prices[country], strict=True)
    ]
    daily_df = create_dataframe(
        spark, rows, "country string, date_day date, avg_price_eur_mwh double"
    )
    expected = [
        (
            a,
            b,
            40,
            np.mean(x - y),
            np.mean(abs(x - y)),
            None if b == "H" else np.corrcoef(x, y)[0, 1],
        )
        for a, x in prices.items()
        for b, y in prices.items()
        if a < b
    ]
    for n_tiles in (1, 5):
        assert_same_rows(
            cross_border.compute_price_spreads(daily_df, n_tiles), expected
        )


def test_negative_price_episode_spans_multiple_blocks(spark):
    prices_df = hourly_prices(spark, {"NL": [0.0] + [-1.0] * 3000 + [None, -2.0]})
    market_df = prices_df.withColumn("renewable_share_pct", lit(None).cast("double"))
    result = (
        price_patterns.find_negative_episodes(market_df)
        .orderBy("start_utc")
        .select("n_hours", "avg_price_eur_mwh")
    )
    assert collect_rows(result) == [(3000, -1.0), (1, -2.0)]
