"""DuckDB SQL equivalents of the :mod:`powermarket.queries.incremental` queries, using default arguments."""

from powermarket.queries.derived_sql import with_derived_ctes

_CUTOFF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

SILVER_UPSERT_GENERATION = with_derived_ctes(f"""
    WITH landings AS (
        SELECT country, datetime_utc, psr_type, min(landed_at) AS first_landed_at
        FROM generation_points WHERE quantity_mw IS NOT NULL GROUP BY ALL)
    SELECT country, datetime_utc, psr_type, psr_type_name, is_renewable, quantity_mw, landed_at,
           CASE WHEN first_landed_at >= {_CUTOFF} THEN 'inserted'
                WHEN landed_at >= {_CUTOFF} THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM latest_generation JOIN landings USING (country, datetime_utc, psr_type) JOIN types USING (psr_type)
""")

GOLD_INCREMENTAL_REFRESH = with_derived_ctes(f"""
    SELECT * RENAME (date_day AS date), EXISTS (
        FROM points
        WHERE landed_at >= {_CUTOFF} AND points.country = daily.country
          AND CAST(datetime_utc AS DATE) IS NOT DISTINCT FROM date_day) AS refreshed
    FROM daily
""")

PRICE_REVISION_HISTORY = """
    WITH landings AS (
        SELECT country, datetime_utc, landed_at, max(price_eur_mwh) AS price_eur_mwh
        FROM price_points WHERE datetime_utc IS NOT NULL AND price_eur_mwh IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT * FROM landings
        QUALIFY price_eur_mwh IS DISTINCT FROM
            lag(price_eur_mwh) OVER (PARTITION BY country, datetime_utc ORDER BY landed_at))
    SELECT country, datetime_utc, CAST(row_number() OVER history AS INTEGER) AS version_no, price_eur_mwh,
           landed_at AS valid_from, lead(landed_at) OVER history AS valid_to,
           lead(landed_at) OVER history IS NULL AS is_current
    FROM changes
    WINDOW history AS (PARTITION BY country, datetime_utc ORDER BY landed_at)
"""

PRICES_KNOWN_AT = f"""
    SELECT * FROM ({PRICE_REVISION_HISTORY}) WHERE valid_from <= {_CUTOFF}
    QUALIFY version_no = max(version_no) OVER (PARTITION BY country, datetime_utc)
"""
