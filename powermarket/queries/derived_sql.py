"""Shared DuckDB SQL CTEs for the derived tables.

Values are converted to 128-bit fixed-point integers in units of ``1 / FIXED_POINT_SCALE``, so that
sums, comparisons and rounding are exact. The fixed-point columns are ``price``, ``mw``, ``total``
and ``renewable``; ``tenths`` is the renewable share in tenths of a percent.
"""

# Six decimal places, with an extra factor of 60 so that hourly means are also integers.
FIXED_POINT_SCALE = 60_000_000


def to_fixed_point(expr: str) -> str:
    """Return SQL that converts a double to an integer in units of ``1 / FIXED_POINT_SCALE``."""
    return f"(CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(28, 6)) * 1000000 AS HUGEINT) * 60)"


def rounded_divide(numerator: str, denominator: str) -> str:
    """Return SQL for integer division that rounds half away from zero. The denominator must be positive."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + ({denominator})) // (2 * ({denominator}))))"


def rounded_mean(column: str, decimals: int) -> str:
    """Return a SQL aggregate for the mean of a double column, rounded exactly to ``decimals`` places."""
    scale = 10**decimals
    return f"({rounded_divide(f'sum({to_fixed_point(column)}) * {scale}', f'count({column}) * {FIXED_POINT_SCALE}')} / {scale})"


def share_tenths(renewable: str, total: str) -> str:
    """Return SQL for the renewable share in tenths of a percent, which is null unless the total is positive."""
    return f"(CASE WHEN {total} > 0 THEN {rounded_divide(f'1000 * {renewable}', total)} END)"


def _mix_sql(source_table: str, time_column: str) -> str:
    return f"""
        SELECT *, {share_tenths("renewable", "total")} AS tenths
        FROM (
            SELECT country, {time_column}, sum(mw) AS total,
                   sum(CASE WHEN is_renewable THEN mw ELSE 0 END) AS renewable
            FROM {source_table} LEFT JOIN production_types USING (psr_type)
            GROUP BY ALL)"""


_DERIVED_CTES = f"""
    points AS (
        SELECT 'prices' AS kind, country, datetime_utc, CAST(NULL AS VARCHAR) AS psr_type,
               price_eur_mwh AS point_value, dt, landed_at
        FROM price_points
        UNION ALL
        SELECT 'generation', country, datetime_utc, psr_type, quantity_mw, dt, landed_at
        FROM generation_points),
    prices AS (
        SELECT DISTINCT country, datetime_utc, price_eur_mwh, {to_fixed_point("price_eur_mwh")} AS price
        FROM price_points),
    priced AS (SELECT * FROM prices WHERE datetime_utc IS NOT NULL AND price IS NOT NULL),
    generation AS (
        SELECT DISTINCT country, datetime_utc, psr_type, quantity_mw, {to_fixed_point("quantity_mw")} AS mw
        FROM generation_points),
    types AS (
        SELECT psr_type, coalesce(psr_type_name, 'Unknown (' || psr_type || ')') AS psr_type_name,
               coalesce(is_renewable, false) AS is_renewable
        FROM (SELECT DISTINCT psr_type FROM generation_points) LEFT JOIN production_types USING (psr_type)),
    mix AS ({_mix_sql("generation", "datetime_utc")}),
    market AS (
        SELECT country, datetime_utc, price_eur_mwh, total / {FIXED_POINT_SCALE} AS total_generation_mw,
               renewable / {FIXED_POINT_SCALE} AS renewable_generation_mw, tenths / 10 AS renewable_share_pct
        FROM prices LEFT JOIN mix USING (country, datetime_utc)),
    daily_sums AS (
        SELECT country, CAST(datetime_utc AS DATE) AS date_day, count(price) AS n, sum(price) AS s,
               sum(price * price) AS ss, min(price) AS low, max(price) AS high,
               sum(tenths) AS tenths, count(tenths) AS n_shares
        FROM prices LEFT JOIN mix USING (country, datetime_utc)
        GROUP BY ALL),
    daily AS (
        SELECT country, date_day,
               {rounded_divide("s * 100", f"n * {FIXED_POINT_SCALE}")} / 100 AS avg_price_eur_mwh,
               {rounded_divide("low * 100", str(FIXED_POINT_SCALE))} / 100 AS min_price_eur_mwh,
               {rounded_divide("high * 100", str(FIXED_POINT_SCALE))} / 100 AS max_price_eur_mwh,
               CASE WHEN n > 1 THEN
                   floor((sqrt(4 * (n * ss - s * s) // (n * (n - 1)) // {(FIXED_POINT_SCALE // 100) ** 2}) + 1) / 2) / 100
               END AS price_volatility,
               {rounded_divide("tenths", "n_shares")} / 10 AS avg_renewable_share_pct
        FROM daily_sums),
    latest AS (
        SELECT * FROM points
        WHERE datetime_utc IS NOT NULL AND point_value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY kind, country, datetime_utc, psr_type ORDER BY landed_at DESC, point_value DESC) = 1),
    latest_prices AS (
        SELECT country, datetime_utc, point_value AS price_eur_mwh, {to_fixed_point("point_value")} AS price
        FROM latest WHERE kind = 'prices'),
    latest_generation AS (
        SELECT country, datetime_utc, psr_type, point_value AS quantity_mw, {to_fixed_point("point_value")} AS mw,
               landed_at
        FROM latest WHERE kind = 'generation'),
    latest_mix AS ({_mix_sql("latest_generation", "datetime_utc")}),
    hourly_prices AS (
        SELECT country, date_trunc('hour', datetime_utc) AS hour_utc, sum(price) // count(*) AS price
        FROM latest_prices GROUP BY ALL),
    hourly_generation AS (
        SELECT country, date_trunc('hour', datetime_utc) AS hour_utc, psr_type, sum(mw) // count(*) AS mw,
               max(quantity_mw) AS peak_mw
        FROM latest_generation GROUP BY ALL),
    hourly_mix AS ({_mix_sql("hourly_generation", "hour_utc")}),
    resampled AS (SELECT * FROM hourly_prices FULL JOIN hourly_mix USING (country, hour_utc))
"""


def with_derived_ctes(query: str) -> str:
    """Prepend the shared derived-table CTEs to ``query``."""
    return f"WITH {_DERIVED_CTES} SELECT * FROM ({query})"
