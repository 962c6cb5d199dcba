"""DuckDB reference SQL for the queries in :mod:`powermarket.queries.quality`."""

from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes

SILVER_QUALITY_AUDIT = with_derived_ctes("""
    SELECT 'prices' AS kind, count(*) AS n_rows, count(*) - count(datetime_utc) AS n_null_timestamps,
           count(*) - (SELECT count(*) FROM prices) AS n_duplicates
    FROM price_points
    UNION ALL
    SELECT 'generation', count(*), count(*) - count(datetime_utc), count(*) - (SELECT count(*) FROM generation)
    FROM generation_points
""")

DQ_NOT_NULL = with_derived_ctes("""
    SELECT kind, 'datetime_utc' AS column_name, * EXCLUDE (kind) FROM points WHERE datetime_utc IS NULL
    UNION ALL
    SELECT kind, CASE kind WHEN 'prices' THEN 'price_eur_mwh' ELSE 'quantity_mw' END, * EXCLUDE (kind)
    FROM points WHERE point_value IS NULL
""")

DQ_UNIQUE = with_derived_ctes("""
    SELECT kind, country, datetime_utc, psr_type, count(*) AS n_values, min(point_value) AS min_value,
           max(point_value) AS max_value
    FROM (SELECT DISTINCT * EXCLUDE (dt, landed_at) FROM points WHERE datetime_utc IS NOT NULL)
    GROUP BY ALL HAVING count(*) > 1
""")

DQ_RELATIONSHIPS = with_derived_ctes("""
    SELECT column_name, orphan_value, count(*) AS n_rows, min(datetime_utc) AS first_instant,
           max(datetime_utc) AS last_instant
    FROM (
        SELECT 'country' AS column_name, country AS orphan_value, datetime_utc
        FROM generation ANTI JOIN (SELECT DISTINCT country FROM prices) USING (country)
        UNION ALL
        SELECT 'date_day', strftime(datetime_utc, '%Y-%m-%d'), datetime_utc
        FROM generation ANTI JOIN daily ON CAST(datetime_utc AS DATE) = date_day
        WHERE datetime_utc IS NOT NULL
        UNION ALL
        SELECT 'psr_type', psr_type, datetime_utc FROM generation ANTI JOIN production_types USING (psr_type))
    GROUP BY ALL
""")

MARKET_JOIN_COVERAGE = with_derived_ctes("""
    SELECT country, CAST(datetime_utc AS DATE) AS date_day, count(*) FILTER (len(feeds) = 2) AS n_both,
           count(*) FILTER (feeds = ['prices']) AS n_price_only,
           count(*) FILTER (feeds = ['generation']) AS n_generation_only
    FROM (SELECT country, datetime_utc, list(DISTINCT kind) AS feeds FROM points GROUP BY ALL)
    WHERE datetime_utc IS NOT NULL
    GROUP BY ALL
""")

SERIES_GAPS = with_derived_ctes("""
    WITH covered AS (
        SELECT DISTINCT kind, country, psr_type, date_trunc('hour', datetime_utc) AS hour_utc FROM latest),
    steps AS (
        SELECT kind, country, psr_type,
               lag(hour_utc) OVER (PARTITION BY kind, country, psr_type ORDER BY hour_utc) + INTERVAL 1 HOUR
                   AS gap_start,
               hour_utc AS gap_end
        FROM covered)
    SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours FROM steps WHERE gap_start < gap_end
""")

LATE_ARRIVAL_REPORT = with_derived_ctes("""
    SELECT kind, country, count(*) AS n_days, count(*) FILTER (delay >= 24) AS n_late_days,
           count(*) FILTER (n_deliveries > 1) AS n_resent_days, avg(delay) AS avg_delay_hours,
           max(delay) AS max_delay_hours
    FROM (
        SELECT kind, country, count(DISTINCT landed_at) AS n_deliveries,
               (epoch_us(min(landed_at)) - epoch_us(dt + INTERVAL 30 HOUR)) / 3600000000 AS delay
        FROM points GROUP BY kind, country, dt)
    GROUP BY ALL
""")

REVISION_IMPACT = with_derived_ctes(f"""
    WITH revised AS (
        SELECT country, datetime_utc, count(*) AS n_revised_types
        FROM (SELECT country, datetime_utc, psr_type, count(mw) AS n_values FROM generation GROUP BY ALL)
        WHERE n_values > 1
        GROUP BY ALL)
    SELECT revised.*, mix.total / {FIXED_POINT_SCALE} AS kept_total_mw, latest_mix.total / {FIXED_POINT_SCALE} AS latest_total_mw,
           mix.tenths / 10 AS kept_share_pct, latest_mix.tenths / 10 AS latest_share_pct
    FROM revised JOIN mix USING (country, datetime_utc) JOIN latest_mix USING (country, datetime_utc)
""")
