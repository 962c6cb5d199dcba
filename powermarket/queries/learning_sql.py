"""DuckDB SQL equivalent of the only :mod:`powermarket.queries.learning` query expressible in SQL."""

from powermarket.queries.derived_sql import with_derived_ctes
from powermarket.queries.prices_sql import COMMON_DAYS

COUPLED_COUNTRY_GROUPS = with_derived_ctes(f"""
    WITH RECURSIVE pairs AS (
        SELECT country_a, country_b FROM ({COMMON_DAYS})
        GROUP BY ALL
        HAVING count(*) >= 3 AND 3 * count(*) FILTER (abs(cents_a - cents_b) <= 1000) >= 2 * count(*)),
    links(here, there) AS (FROM pairs UNION ALL SELECT country_b, country_a FROM pairs),
    reachable(country, here) AS (
        SELECT DISTINCT country, country FROM priced
        UNION
        SELECT country, there FROM reachable JOIN links USING (here))
    SELECT country, min(here) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.here = country) AS n_links
    FROM reachable GROUP BY country
""")
