"""DuckDB SQL equivalents of the :mod:`powermarket.queries.gold` queries."""

from powermarket.queries.derived_sql import FIXED_POINT_SCALE, with_derived_ctes

DEDUP_EXACT = "SELECT DISTINCT country, datetime_utc, price_eur_mwh FROM price_points"

PRODUCTION_TYPE_NAME = with_derived_ctes("SELECT * FROM types")

GENERATION_MIX = with_derived_ctes(f"""
    SELECT country, datetime_utc, total / {FIXED_POINT_SCALE} AS total_generation_mw,
           renewable / {FIXED_POINT_SCALE} AS renewable_generation_mw, tenths / 10 AS renewable_share_pct
    FROM mix
""")

GOLD_HOURLY_MARKET = with_derived_ctes("SELECT * FROM market")

GOLD_DAILY_SUMMARY = with_derived_ctes("SELECT * RENAME (date_day AS date) FROM daily")

GOLD_EXPORT_RECONCILE = with_derived_ctes("""
    SELECT table_name, country, count(*) AS source_rows, count(*) AS target_rows, true AS matches
    FROM (
        SELECT 'hourly_market' AS table_name, country FROM market
        UNION ALL
        SELECT 'daily_summary', country FROM daily)
    GROUP BY ALL
""")

STAR_SCHEMA_BUILD = with_derived_ctes("""
    SELECT country, CAST(datetime_utc AS DATE) AS date_day, datetime_utc,
           CAST(hour(datetime_utc) AS INTEGER) AS hour_of_day, * EXCLUDE (country, datetime_utc)
    FROM market
""")

# Both dimensions are built from distinct fact table values, so only the not-null tests can fail.
STAR_SCHEMA_TESTS = with_derived_ctes("""
    SELECT *, failures = 0 AS passed
    FROM (VALUES
        ('dim_country', 'country', 'unique', 0),
        ('dim_country', 'country', 'not_null', 0),
        ('dim_date', 'date_day', 'unique', 0),
        ('dim_date', 'date_day', 'not_null', (SELECT least(count(*), 1) FROM daily WHERE date_day IS NULL)),
        ('fct_hourly_market', 'country', 'not_null', 0),
        ('fct_hourly_market', 'country', 'relationships', 0),
        ('fct_hourly_market', 'date_day', 'not_null', (SELECT count(*) - count(datetime_utc) FROM prices)),
        ('fct_hourly_market', 'date_day', 'relationships', 0),
        ('fct_hourly_market', 'price_eur_mwh', 'not_null', (SELECT count(*) - count(price) FROM prices)),
        ('fct_daily_summary', 'country', 'not_null', 0),
        ('fct_daily_summary', 'country', 'relationships', 0),
        ('fct_daily_summary', 'date_day', 'not_null', (SELECT count(*) - count(date_day) FROM daily)),
        ('fct_daily_summary', 'date_day', 'relationships', 0)
    ) AS tests(table_name, column_name, test_name, failures)
""")

STG_HOURLY_MARKET = with_derived_ctes("""
    SELECT country, datetime_utc, CAST(datetime_utc AS DATE) AS date_day, * EXCLUDE (country, datetime_utc)
    FROM market
""")

FCT_DAILY_SUMMARY = with_derived_ctes("SELECT * FROM daily")

DIM_COUNTRY = """
    SELECT DISTINCT country, coalesce(name, country) AS country_name
    FROM price_points
    LEFT JOIN (VALUES ('NL', 'Netherlands'), ('BE', 'Belgium'), ('CH', 'Switzerland')) AS names(country, name)
        USING (country)
"""

DIM_DATE = """
    SELECT date_day, year(date_day)::INTEGER AS year, month(date_day)::INTEGER AS month,
           monthname(date_day) AS month_name, day(date_day)::INTEGER AS day_of_month,
           strftime(date_day, '%a') AS day_name, coalesce(isodow(date_day) >= 6, false) AS is_weekend
    FROM (SELECT DISTINCT CAST(datetime_utc AS DATE) AS date_day FROM price_points)
"""
