"""DuckDB reference SQL for the queries in :mod:`powermarket.queries.bronze`."""

_LISTING_CTES = r"""
    pieces AS (
        SELECT *, regexp_extract(
            path, '\Aentsoe/(prices|generation)/dt=(\d{4}-\d\d-\d\d)/([A-Z]{2})\.(xml|zip)\z',
            ['kind', 'dt', 'country', 'ext']) AS piece
        FROM bronze_files),
    feed_files AS (
        SELECT path, size_bytes, piece.kind, TRY_CAST(piece.dt AS DATE) AS dt, piece.country, piece.ext
        FROM pieces WHERE TRY_CAST(piece.dt AS DATE) >= DATE '0001-01-01')
"""

_RESPONSE_FILES_CTES = """
    bodies AS (
        SELECT *, coalesce(body_bytes, encode(body_text)) AS body,
               CASE WHEN body_bytes[1:2] = 'PK'::BLOB THEN 'zip' ELSE 'xml' END AS ext
        FROM feed_responses WHERE outcome = 'ok'),
    response_files AS (
        SELECT format('entsoe/{}/dt={}/{}.{}', kind, dt, country, ext) AS path, kind, dt, country, ext,
               fetch_id, octet_length(body) AS n_bytes, sha256(body) AS sha256, fetched_at
        FROM bodies WHERE body IS NOT NULL)
"""


def _expected_days_sql(source_table: str) -> str:
    return f"""
        SELECT unnest(['prices', 'generation']) AS kind, country, CAST(day AS DATE) AS dt
        FROM (
            SELECT country, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS day
            FROM {source_table} GROUP BY country)"""


BRONZE_CLASSIFY = f"WITH {_RESPONSE_FILES_CTES} SELECT DISTINCT fetch_id, path, ext, n_bytes FROM response_files"

BRONZE_LAND = f"""
    WITH {_RESPONSE_FILES_CTES}
    SELECT * EXCLUDE (fetched_at) FROM response_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

BRONZE_INVENTORY = f"""
    WITH {_LISTING_CTES}
    SELECT path, dt IS NOT NULL AS accepted, kind, dt, country, ext, bronze_files.size_bytes AS n_bytes,
           content[1:2] = 'PK'::BLOB AS is_zip
    FROM bronze_files LEFT JOIN feed_files USING (path)
"""

INGEST_RUN_REPORT = """
    WITH fetches AS (
        SELECT *, bool_or(outcome = 'ok') OVER (PARTITION BY kind, dt, country) AS has_landed
        FROM (SELECT DISTINCT * FROM feed_responses))
    SELECT kind, dt,
           count(*) FILTER (outcome = 'ok') AS n_ok,
           count(*) FILTER (outcome = 'no_data') AS n_no_data,
           count(*) FILTER (outcome = 'failed') AS n_failed,
           CAST(coalesce(sum(octet_length(coalesce(body_bytes, encode(body_text)))) FILTER (outcome = 'ok'), 0)
                AS BIGINT) AS n_bytes,
           coalesce(string_agg(DISTINCT country, ',' ORDER BY country) FILTER (NOT has_landed), '')
               AS open_countries
    FROM fetches GROUP BY ALL
"""

FEED_COVERAGE = f"""
    WITH {_LISTING_CTES}
    SELECT kind, country, dt, CASE WHEN count(path) > 0 THEN 'landed' ELSE 'missing' END AS status,
           count(path) AS n_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS n_bytes
    FROM ({_expected_days_sql("feed_files")}) LEFT JOIN feed_files USING (kind, country, dt)
    GROUP BY ALL
"""

REFETCH_PLAN = f"""
    WITH open_days AS (
        SELECT kind, country, dt, count(*) FILTER (outcome = 'failed') AS n_failed,
               count(*) FILTER (outcome = 'no_data') AS n_no_data, count(outcome) AS n_fetches
        FROM ({_expected_days_sql("feed_responses")})
        LEFT JOIN (SELECT DISTINCT * FROM feed_responses) USING (kind, country, dt)
        GROUP BY ALL HAVING count(*) FILTER (outcome = 'ok') = 0),
    numbered AS (
        SELECT *, dt - CAST(row_number() OVER (PARTITION BY kind, country ORDER BY dt) AS INTEGER) AS run
        FROM open_days)
    SELECT kind, country, min(dt) AS first_day, max(dt) AS last_day, count(*) AS n_days,
           CAST(sum(n_failed) AS BIGINT) AS n_failed, CAST(sum(n_no_data) AS BIGINT) AS n_no_data,
           count(*) FILTER (n_fetches = 0) AS n_untried_days
    FROM numbered GROUP BY kind, country, run
"""
