"""DuckDB SQL equivalents of the :mod:`powermarket.queries.prices` queries."""

from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes

CHEAPEST_HOURS = with_derived_ctes(f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY avg_price_eur_mwh, hour_of_day) AS INTEGER)
                  AS price_rank
    FROM (
        SELECT country, CAST(hour(datetime_utc) AS INTEGER) AS hour_of_day,
               sum(price) / (count(*) * {FIXED_POINT_SCALE}) AS avg_price_eur_mwh, count(*) AS n_prices
        FROM priced GROUP BY ALL)
    QUALIFY price_rank <= 3
""")

PRICE_PROFILE_BY_DAY_TYPE = with_derived_ctes("""
    SELECT country, isodow(datetime_utc) >= 6 AS is_weekend, CAST(hour(datetime_utc) AS INTEGER) AS hour_of_day,
           count(*) AS n_prices, avg(price_eur_mwh) AS avg_price_eur_mwh,
           quantile_cont(price_eur_mwh, 0.1) AS p10_price, quantile_cont(price_eur_mwh, 0.5) AS median_price,
           quantile_cont(price_eur_mwh, 0.9) AS p90_price
    FROM priced GROUP BY ALL
""")

CHEAPEST_LOAD_WINDOW = with_derived_ctes(f"""
    WITH starts AS (
        SELECT country, CAST(hour_utc AS DATE) AS date_day, hour_utc AS start_utc,
               sum(price) OVER run AS cost, count(*) OVER run AS n_hours,
               avg(price) OVER (PARTITION BY country, CAST(hour_utc AS DATE)) / {FIXED_POINT_SCALE} AS day_price
        FROM hourly_prices
        WINDOW run AS (
            PARTITION BY country ORDER BY hour_utc RANGE BETWEEN CURRENT ROW AND INTERVAL 3 HOUR FOLLOWING))
    SELECT country, date_day, start_utc, cost / 4 / {FIXED_POINT_SCALE} AS window_price, day_price
    FROM starts WHERE n_hours = 4
    QUALIFY row_number() OVER (PARTITION BY country, date_day ORDER BY cost, start_utc) = 1
""")

FLEXIBLE_LOAD_SAVINGS = with_derived_ctes(f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY country, CAST(hour_utc AS DATE) ORDER BY price) AS place
        FROM hourly_prices
        QUALIFY count(*) OVER (PARTITION BY country, CAST(hour_utc AS DATE)) = 24)
    SELECT *, flat_cost_eur - flexible_cost_eur AS saving_eur
    FROM (
        SELECT country, CAST(date_trunc('month', hour_utc) AS DATE) AS month_start, count(*) // 24 AS n_days,
               sum(price) FILTER (place <= 6) / {FIXED_POINT_SCALE} AS flexible_cost_eur,
               sum(price) / 4 / {FIXED_POINT_SCALE} AS flat_cost_eur
        FROM ranked GROUP BY ALL)
""")

PRICE_GRID_FILLED = with_derived_ctes("""
    WITH marks AS (
        SELECT country, unnest(generate_series(
            date_trunc('hour', min(datetime_utc)), max(datetime_utc), INTERVAL 15 MINUTE)) AS mark
        FROM latest_prices GROUP BY country)
    SELECT marks.country, mark AS datetime_utc, price_eur_mwh, known.datetime_utc AS source_utc,
           known.datetime_utc < mark AS is_filled
    FROM marks ASOF JOIN latest_prices AS known ON marks.country = known.country AND mark >= known.datetime_utc
    WHERE mark < known.datetime_utc + INTERVAL 24 HOUR
""")

LOCAL_DAY_BASE_PEAK = with_derived_ctes(f"""
    WITH local_hours AS (
        SELECT country, price, CAST(clock AS DATE) AS delivery_day,
               isodow(clock) <= 5 AND hour(clock) BETWEEN 8 AND 19 AS is_peak
        FROM (SELECT *, timezone('Europe/Amsterdam', hour_utc) AS clock FROM hourly_prices))
    SELECT country, delivery_day, count(*) AS n_hours,
           count(*) * 3600 = epoch(timezone('Europe/Amsterdam', CAST(delivery_day + 1 AS TIMESTAMP)))
                           - epoch(timezone('Europe/Amsterdam', CAST(delivery_day AS TIMESTAMP))) AS is_complete,
           avg(price) / {FIXED_POINT_SCALE} AS base_price, avg(price) FILTER (is_peak) / {FIXED_POINT_SCALE} AS peak_price,
           avg(price) FILTER (NOT is_peak) / {FIXED_POINT_SCALE} AS offpeak_price
    FROM local_hours GROUP BY country, delivery_day
""")

MARKET_CALENDAR_ROLLUP = with_derived_ctes("""
    SELECT CASE grouping(country, year, month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
           country, year, month, count(*) AS n_prices, avg(price_eur_mwh) AS avg_price_eur_mwh,
           min(price_eur_mwh) AS min_price_eur_mwh, max(price_eur_mwh) AS max_price_eur_mwh,
           avg(renewable_share_pct) AS avg_renewable_share_pct
    FROM (
        SELECT *, year(datetime_utc)::INTEGER AS year, month(datetime_utc)::INTEGER AS month
        FROM market WHERE datetime_utc IS NOT NULL AND price_eur_mwh IS NOT NULL)
    GROUP BY ROLLUP (country, year, month) HAVING count(*) > 0
""")

ROLLING_DAILY_TRENDS = with_derived_ctes("""
    SELECT today.country, today.date_day, today.avg_price_eur_mwh,
           today.avg_price_eur_mwh - max(past.avg_price_eur_mwh) FILTER (past.date_day = today.date_day - 1)
               AS price_change,
           count(*) AS n_days, avg(past.avg_price_eur_mwh) AS price_14d,
           avg(past.price_volatility) AS volatility_14d, avg(past.avg_renewable_share_pct) AS share_14d
    FROM daily AS today JOIN daily AS past
        ON past.country = today.country AND past.date_day BETWEEN today.date_day - 13 AND today.date_day
    GROUP BY today.country, today.date_day, today.avg_price_eur_mwh
""")

NEGATIVE_PRICE_EPISODES = with_derived_ctes(f"""
    SELECT country, min(hour_utc) AS start_utc, max(hour_utc) + INTERVAL 1 HOUR AS end_utc, count(*) AS n_hours,
           min(price) / {FIXED_POINT_SCALE} AS min_price_eur_mwh, avg(price) / {FIXED_POINT_SCALE} AS avg_price_eur_mwh,
           avg(tenths) / 10 AS avg_renewable_share_pct
    FROM (
        SELECT *, hour_utc - to_hours(row_number() OVER (PARTITION BY country ORDER BY hour_utc)) AS run
        FROM resampled WHERE price < 0)
    GROUP BY country, run
""")

PRICE_SPIKES = with_derived_ctes(f"""
    WITH sums AS (
        SELECT *, count(*) OVER baseline AS n, sum(price) OVER baseline AS s,
               count(*) OVER baseline * sum(price * price) OVER baseline
                   - sum(price) OVER baseline * sum(price) OVER baseline AS scatter
        FROM hourly_prices
        WINDOW baseline AS (
            PARTITION BY country ORDER BY hour_utc
            RANGE BETWEEN INTERVAL 336 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
    SELECT country, hour_utc, price / {FIXED_POINT_SCALE} AS price_eur_mwh, s / n / {FIXED_POINT_SCALE} AS baseline_mean,
           sqrt(scatter / n / (n - 1)) / {FIXED_POINT_SCALE} AS baseline_stddev,
           (n * price - s) / n / sqrt(scatter / n / (n - 1)) AS z_score
    FROM sums
    WHERE n >= 24 AND scatter > 0 AND (n * price - s) * (n * price - s) * (n - 1) > 9 * n * scatter
""")

CHEAPEST_COUNTRY_BY_HOUR = with_derived_ctes(f"""
    SELECT hour_utc, count(*) AS n_countries,
           first(country ORDER BY price, country) AS cheapest_country, min(price) / {FIXED_POINT_SCALE} AS min_price_eur_mwh,
           first(country ORDER BY price DESC, country) AS dearest_country,
           max(price) / {FIXED_POINT_SCALE} AS max_price_eur_mwh, (max(price) - min(price)) / {FIXED_POINT_SCALE} AS spread_eur_mwh
    FROM hourly_prices GROUP BY ALL HAVING count(*) >= 2
""")

COMMON_DAYS = """
    SELECT a.country AS country_a, b.country AS country_b,
           round(a.avg_price_eur_mwh * 100) AS cents_a, round(b.avg_price_eur_mwh * 100) AS cents_b
    FROM daily AS a JOIN daily AS b ON a.date_day = b.date_day AND a.country < b.country
    WHERE a.avg_price_eur_mwh IS NOT NULL AND b.avg_price_eur_mwh IS NOT NULL
"""

COUNTRY_PRICE_SPREADS = with_derived_ctes(f"""
    SELECT country_a, country_b, count(*) AS n_days, avg(cents_a - cents_b) / 100 AS avg_spread,
           avg(abs(cents_a - cents_b)) / 100 AS avg_abs_spread,
           CASE WHEN count(DISTINCT cents_a) > 1 AND count(DISTINCT cents_b) > 1
                THEN corr(cents_a, cents_b) END AS correlation
    FROM ({COMMON_DAYS}) GROUP BY ALL
""")
