"""Validate approximate and ML queries against exact results, dense reference solutions and holdout sets."""

import numpy as np
import pandas as pd
import pytest

from powermarket.queries import learning, prices, quality, renewables
from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes
from tests.support import dense
from tests.support.compare import assert_same_rows, run_sql

_HOURLY_PRICES = (
    f"SELECT country, hour_utc, price / {FIXED_POINT_SCALE} AS value FROM hourly_prices"
)
_HOURLY_SHARES = "SELECT country, hour_utc, tenths / 10 AS value FROM hourly_mix WHERE tenths IS NOT NULL"


def _select(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, with_derived_ctes(sql)).to_pandas()


def _get_holdout_hours(data_dir, hours_sql):
    """Return the hours in the latest 20% of days that have a baseline value 24 hours earlier."""
    sql = f"""
        WITH hours AS ({hours_sql}),
        test_days AS (
            SELECT day FROM (SELECT DISTINCT CAST(hour_utc AS DATE) AS day FROM hours)
            QUALIFY row_number() OVER (ORDER BY day DESC) <= ceil(count(*) OVER () / 5))
        SELECT now.country, now.hour_utc, now.value AS actual, before.value AS baseline
        FROM hours AS now
        JOIN hours AS before ON before.country = now.country AND before.hour_utc = now.hour_utc - INTERVAL 24 HOUR
        JOIN test_days ON day = CAST(now.hour_utc AS DATE)"""
    return run_sql(data_dir, with_derived_ctes(sql))


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = _select(
        data_dir,
        "SELECT country, year(datetime_utc) AS year, price_eur_mwh FROM priced",
    )
    groups = dict(list(groups.groupby(["country", "year"]).price_eur_mwh))
    rows = prices.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for country, year, n_prices, *estimates in rows:
        values = groups[country, year]
        assert n_prices == len(values) and estimates == sorted(estimates)
        for p, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert (values < estimate).mean() <= p + 0.01 and (
                values <= estimate
            ).mean() >= p - 0.01


def test_duration_curve_rank_error_is_within_two_percent(spark, data_dir):
    groups = _select(
        data_dir, "SELECT country, psr_type, quantity_mw FROM latest_generation"
    )
    groups = dict(list(groups.groupby(["country", "psr_type"]).quantity_mw))
    rows = renewables.approx_generation_duration(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*key, pct) for key in groups for pct in range(10, 100, 10)
    ]
    for country, psr_type, time_pct, n_points, level in rows:
        values = groups[country, psr_type]
        assert n_points == len(values)
        assert (
            100 * (values >= level).mean() >= time_pct - 2
            and 100 * (values > level).mean() <= time_pct + 2
        )


def test_duplicate_estimates_are_within_three_percent(spark, data_dir):
    expected = _select(
        data_dir,
        """SELECT kind, country, count(*) AS n, count(DISTINCT (datetime_utc, psr_type)) AS n_keys,
                  count(DISTINCT (datetime_utc, psr_type, point_value)) AS n_distinct
           FROM points GROUP BY ALL""",
    ).set_index(["kind", "country"])
    rows = quality.approx_duplicate_audit(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for kind, country, n_rows, *estimates in rows:
        n, *exact_counts = expected.loc[kind, country]
        assert n_rows == n and all(1 <= estimate <= n for estimate in estimates)
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_robust_effect_minimizes_huber_loss(spark, data_dir):
    pairs = _select(
        data_dir,
        "SELECT country, renewable_share_pct AS x, price_eur_mwh AS y FROM market",
    ).dropna()
    groups = {
        country: rows
        for country, rows in pairs.groupby("country")
        if rows.x.nunique() >= 3
    }
    fitted = learning.renewable_effect_robust(spark, data_dir).collect()
    assert sorted(row.country for row in fitted) == list(groups)
    for country, n, slope, intercept, loss in fitted:
        x = groups[country].x.to_numpy()
        y = groups[country].y.to_numpy()
        assert n == len(x)
        assert loss == pytest.approx(
            dense.huber_loss(y - intercept - slope * x), rel=1e-9
        )
        assert loss == pytest.approx(dense.minimize_huber_loss(x, y), rel=1e-9)


def test_adjusted_effect_matches_two_way_fixed_effects_fit(spark, data_dir):
    hours = _select(
        data_dir,
        f"SELECT country, hour_utc, price / {FIXED_POINT_SCALE} AS y, tenths / 10 AS x FROM resampled",
    )
    expected = [
        (country, len(rows), dense.fit_two_way_fixed_effects(rows))
        for country, rows in hours.dropna().groupby("country")
    ]
    assert_same_rows(
        learning.renewable_effect_adjusted(spark, data_dir), expected, tolerance=1e-8
    )


def test_price_driver_model_matches_dense_ridge_regression(spark, data_dir):
    hours = _select(
        data_dir,
        f"""SELECT country, hour_utc, psr_type, mw / {FIXED_POINT_SCALE} / 1000 AS gw, price / {FIXED_POINT_SCALE} AS y
            FROM hourly_generation JOIN hourly_prices USING (country, hour_utc)""",
    )
    expected = []
    for country, rows in hours.groupby("country"):
        x = rows.pivot(index="hour_utc", columns="psr_type", values="gw").fillna(0)
        *coefficients, intercept = dense.fit_ridge(
            x.to_numpy(), rows.groupby("hour_utc").y.first().to_numpy()
        )
        expected += [
            (country, *effect, intercept, len(x))
            for effect in zip(x.columns, coefficients, strict=True)
        ]
    assert_same_rows(
        learning.price_driver_model(spark, data_dir), expected, tolerance=1e-8
    )


def test_price_shape_clusters_converge_with_low_inertia(spark, data_dir, sample_dir):
    days = _select(
        data_dir,
        f"""SELECT country, CAST(hour_utc AS DATE) AS date_day, list(price / {FIXED_POINT_SCALE} ORDER BY hour_utc) AS prices
            FROM hourly_prices GROUP BY ALL HAVING count(*) = 24 AND min(price) < max(price)""",
    )
    result = learning.price_shape_clusters(spark, data_dir).toArrow().to_pandas()
    assert len(result) == len(days)
    if result.empty:
        return
    result = result.merge(days, validate="one_to_one")
    shapes = np.stack([(day - day.mean()) / day.std() for day in result.prices])
    assert len(result) == len(days) and set(result.cluster_id) == {0, 1, 2, 3}
    centroids = np.stack(
        [shapes[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.index, result.cluster_id], abs=1e-8
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    if data_dir == sample_dir:
        assert (
            result.distance.sum() <= 0.75 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize(
    ("query", "hours_sql", "bounds"),
    [
        pytest.param(learning.price_forecast, _HOURLY_PRICES, (-1e6, 1e6), id="price"),
        pytest.param(
            learning.renewable_share_forecast, _HOURLY_SHARES, (0, 100), id="share"
        ),
    ],
)
def test_forecast_covers_holdout_and_beats_persistence_baseline(
    spark, data_dir, query, hours_sql, bounds
):
    result = query(spark, data_dir).toArrow()
    assert_same_rows(result.select(range(4)), _get_holdout_hours(data_dir, hours_sql))
    actual, baseline, predicted = (
        result.column(index).to_numpy() for index in (2, 3, 4)
    )
    assert ((predicted >= bounds[0]) & (predicted <= bounds[1])).all()
    if result.num_rows >= 1000:
        assert (
            np.abs(predicted - actual).mean() < 0.9 * np.abs(baseline - actual).mean()
        )


def test_negative_price_risk_covers_holdout(spark, data_dir):
    result = learning.negative_price_risk(spark, data_dir).toArrow()
    hours = _get_holdout_hours(data_dir, _HOURLY_PRICES).to_pylist()
    assert_same_rows(
        result.select(range(3)),
        [(h["country"], h["hour_utc"], h["actual"] < 0) for h in hours],
    )
    assert result.to_pandas().probability.between(0, 1).all()


def test_negative_price_risk_meets_roc_auc_threshold(spark, data_root):
    result = (
        learning.negative_price_risk(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    assert dense.area_under_roc(result.probability, result.is_negative) >= 0.85


def test_price_outlook_covers_next_day_per_country(spark, data_dir):
    expected_sql = f"""
        SELECT country, hour_utc + INTERVAL 24 HOUR, price / {FIXED_POINT_SCALE} FROM hourly_prices
        QUALIFY CAST(hour_utc AS DATE) = max(CAST(hour_utc AS DATE)) OVER (PARTITION BY country)"""
    result = learning.price_outlook(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(range(3)), run_sql(data_dir, with_derived_ctes(expected_sql))
    )
    rows = result.to_pandas()
    assert (
        np.isfinite(rows.predicted_price).all()
        and rows.negative_probability.between(0, 1).all()
    )


def test_imputation_beats_country_mean_on_holdout(spark, data_dir, sample_dir):
    expected_sql = """
        SELECT country, hour_utc, tenths / 10 AS actual,
               avg(tenths / 10) FILTER (day(hour_utc) % 5 <> 0) OVER (PARTITION BY country) AS baseline
        FROM resampled WHERE price IS NOT NULL
        QUALIFY baseline IS NOT NULL AND (actual IS NULL OR day(hour_utc) % 5 = 0)"""
    result = learning.renewable_share_imputation(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(range(4)), run_sql(data_dir, with_derived_ctes(expected_sql))
    )
    rows = result.to_pandas()
    assert rows.estimated_share.between(0, 100).all()
    if data_dir == sample_dir:
        mae = (
            rows[["estimated_share", "baseline_share"]]
            .sub(rows.actual_share, axis=0)
            .abs()
            .mean()
        )
        assert mae.estimated_share <= 0.7 * mae.baseline_share
