"""DuckDB SQL equivalents of the :mod:`powermarket.queries.dashboard` queries, using the default view."""

from powermarket.queries.derived_sql import with_derived_ctes, rounded_mean

_MARKET_IN_VIEW = "market WHERE datetime_utc >= TIMESTAMPTZ '2024-03-19 12:00:00+00'"
_DAILY_IN_VIEW = "daily WHERE date_day >= DATE '2024-03-19'"

DASHBOARD_MARKET_SERIES = with_derived_ctes(
    f"SELECT country, datetime_utc, price_eur_mwh, renewable_share_pct FROM {_MARKET_IN_VIEW}"
)

DASHBOARD_DAILY_REPORT = with_derived_ctes(f"SELECT * FROM {_DAILY_IN_VIEW}")

DASHBOARD_KPIS = with_derived_ctes(f"""
    SELECT {rounded_mean("price_eur_mwh", 1)} AS avg_price_eur_mwh,
           {rounded_mean("renewable_share_pct", 1)} AS avg_renewable_share_pct,
           (SELECT {rounded_mean("price_volatility", 1)} FROM {_DAILY_IN_VIEW}) AS avg_volatility,
           count(*) > 0 AS has_prices,
           count(renewable_share_pct) > 0 AS has_shares,
           EXISTS (FROM {_DAILY_IN_VIEW}) AS has_daily
    FROM {_MARKET_IN_VIEW}
""")

DASHBOARD_REQUEST_KPIS = with_derived_ctes(f"""
    WITH views AS (
        SELECT request_id, requested_at, requested_at - to_days(coalesce(days_back, 14)) AS first_instant,
               unnest(list_distinct(coalesce(countries, (SELECT list(DISTINCT country) FROM prices))))
                   AS country
        FROM dashboard_requests),
    by_instant AS (
        SELECT request_id, count(*) AS n, {rounded_mean("price_eur_mwh", 1)} AS avg_price_eur_mwh,
               {rounded_mean("renewable_share_pct", 1)} AS avg_renewable_share_pct
        FROM views JOIN market USING (country)
        WHERE datetime_utc BETWEEN first_instant AND requested_at
        GROUP BY ALL),
    by_day AS (
        SELECT request_id, {rounded_mean("price_volatility", 1)} AS avg_volatility
        FROM views JOIN daily USING (country)
        WHERE date_day BETWEEN CAST(first_instant AS DATE) AND CAST(requested_at AS DATE)
        GROUP BY ALL)
    SELECT request_id, coalesce(n, 0) AS n_rows, avg_price_eur_mwh, avg_renewable_share_pct, avg_volatility
    FROM dashboard_requests LEFT JOIN by_instant USING (request_id) LEFT JOIN by_day USING (request_id)
""")
