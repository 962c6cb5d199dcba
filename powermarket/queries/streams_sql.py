"""DuckDB reference SQL for the final output of the queries in :mod:`powermarket.queries.streams`."""

from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes

STREAM_FEED_STATUS = """
    WITH fetches AS (
        SELECT *, row_number() OVER (PARTITION BY kind, country ORDER BY fetched_at, fetch_id) AS turn
        FROM (SELECT DISTINCT * FROM feed_responses))
    SELECT kind, country, count(*) AS n_fetches, max(dt) FILTER (outcome = 'ok') AS newest_day,
           arg_max(outcome, turn) AS last_outcome, max(fetched_at) AS last_fetched_at,
           count(*) - coalesce(max(turn) FILTER (outcome = 'ok'), 0) AS misses_since_ok
    FROM fetches GROUP BY ALL
"""

STREAM_SILVER_DEDUP = with_derived_ctes("""
    SELECT country, datetime_utc, psr_type, psr_type_name, is_renewable, quantity_mw
    FROM generation JOIN types USING (psr_type)
""")

STREAM_CURRENT_MARKET = with_derived_ctes(f"""
    SELECT country, datetime_utc, price_eur_mwh, total / {FIXED_POINT_SCALE} AS total_generation_mw,
           renewable / {FIXED_POINT_SCALE} AS renewable_generation_mw, tenths / 10 AS renewable_share_pct
    FROM latest_prices LEFT JOIN latest_mix USING (country, datetime_utc)
""")

STREAM_SLIDING_PRICES = with_derived_ctes("""
    SELECT country, time_bucket(INTERVAL 6 HOUR, datetime_utc) - to_hours(back) AS window_start,
           count(*) AS n_prices, count(*) FILTER (price < 0) AS n_negative,
           avg(price_eur_mwh) AS avg_price_eur_mwh, min(price_eur_mwh) AS min_price_eur_mwh,
           max(price_eur_mwh) AS max_price_eur_mwh
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM priced)
    GROUP BY ALL
""")
