"""DuckDB reference SQL for the queries in :mod:`powermarket.queries.renewables`."""

from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes

MARKET_HOURLY_RESAMPLED = with_derived_ctes(f"""
    SELECT country, hour_utc, price / {FIXED_POINT_SCALE} AS price_eur_mwh, total / {FIXED_POINT_SCALE} AS total_generation_mw,
           renewable / {FIXED_POINT_SCALE} AS renewable_generation_mw, tenths / 10 AS renewable_share_pct
    FROM resampled
""")

MARKET_ASOF_MIX = with_derived_ctes(f"""
    SELECT p.country, p.datetime_utc, price_eur_mwh, m.datetime_utc AS mix_utc,
           total / {FIXED_POINT_SCALE} AS total_generation_mw, tenths / 10 AS renewable_share_pct
    FROM (
        SELECT p.*, CASE WHEN p.datetime_utc < m.datetime_utc + INTERVAL 60 MINUTE THEN m.datetime_utc END AS found
        FROM latest_prices AS p
        ASOF LEFT JOIN latest_mix AS m ON p.country = m.country AND p.datetime_utc >= m.datetime_utc) AS p
    LEFT JOIN latest_mix AS m ON p.country = m.country AND found = m.datetime_utc
""")

GENERATION_BY_TYPE_MONTHLY = with_derived_ctes(f"""
    WITH months AS (
        SELECT country, CAST(date_trunc('month', hour_utc) AS DATE) AS month_start, psr_type,
               count(*) AS n_hours, sum(mw) AS energy, max(peak_mw) AS peak_mw
        FROM hourly_generation GROUP BY ALL)
    SELECT country, month_start, psr_type, psr_type_name, n_hours, energy / {FIXED_POINT_SCALE} AS energy_mwh, peak_mw,
           CASE WHEN sum(energy) OVER all_types > 0 THEN 100 * energy / sum(energy) OVER all_types END AS mix_pct
    FROM months JOIN types USING (psr_type)
    WINDOW all_types AS (PARTITION BY country, month_start)
""")

RENEWABLE_PRICE_EFFECT = with_derived_ctes("""
    SELECT country, count(*) AS n,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN 1 ELSE corr(y, x) ^ 2 END
               AS r2
    FROM (SELECT country, renewable_share_pct AS x, price_eur_mwh AS y FROM market)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
""")

PRICE_BY_RENEWABLE_BAND = with_derived_ctes("""
    SELECT country, CAST(least(greatest(tenths, 0) // 100, 9) * 10 AS INTEGER) AS band_start,
           count(*) AS n_prices, avg(price_eur_mwh) AS avg_price_eur_mwh,
           100 * count(*) FILTER (price < 0) / count(*) AS negative_pct
    FROM priced JOIN mix USING (country, datetime_utc)
    WHERE tenths IS NOT NULL
    GROUP BY ALL
""")

CAPTURE_PRICE_BY_TYPE = with_derived_ctes(f"""
    SELECT *, CASE WHEN base_price > 0 THEN capture_price / base_price END AS capture_rate
    FROM (
        SELECT country, year(hour_utc)::INTEGER AS year, psr_type, sum(mw) / {FIXED_POINT_SCALE} AS energy_mwh,
               sum(mw * price) / {FIXED_POINT_SCALE} / {FIXED_POINT_SCALE} AS value_eur,
               CASE WHEN sum(mw) > 0 THEN sum(mw * price) / sum(mw) / {FIXED_POINT_SCALE} END AS capture_price,
               sum(price) / count(*) / {FIXED_POINT_SCALE} AS base_price
        FROM hourly_generation JOIN hourly_prices USING (country, hour_utc)
        GROUP BY ALL)
""")

GREENEST_HOUR_PREMIUM = with_derived_ctes(f"""
    SELECT country, CAST(hour_utc AS DATE) AS date_day,
           CAST(first(hour(hour_utc) ORDER BY price, hour_utc) AS INTEGER) AS cheapest_hour,
           CAST(first(hour(hour_utc) ORDER BY tenths DESC, hour_utc) AS INTEGER) AS greenest_hour,
           (first(price ORDER BY tenths DESC, hour_utc) - min(price)) / {FIXED_POINT_SCALE} AS premium_eur_mwh,
           (max(tenths) - first(tenths ORDER BY price, hour_utc)) / 10 AS share_gain_pct
    FROM resampled WHERE price IS NOT NULL AND tenths IS NOT NULL
    GROUP BY ALL
""")
