"""Test queries against hand-calculated results on small synthetic inputs with ties, nulls and boundary values.

Other tests compare these queries with SQL. These cases catch logic errors that both implementations share.
"""

from datetime import date, timedelta

import pytest

from powermarket.queries.registry import all_queries
from tests.support import documents as d
from tests.support.awkward import PRODUCTION_TYPES
from tests.support.compare import assert_same_rows
from tests.support.tables import at, write_inputs

SOLAR, GAS = "B16", "B04"
DAY = date(2024, 3, 30)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def hour(offset: float | None):
    return None if offset is None else at(f"{DAY}T00:00") + timedelta(hours=offset)


def price(offset, value, country="NL", landed=0, dt=0) -> tuple:
    return country, hour(offset), value, day(dt), hour(landed)


def build_generation_point(offset, psr_type, value, country="NL", landed=0) -> tuple:
    return country, hour(offset), psr_type, value, DAY, hour(landed)


def prices(*values, first=0) -> list[tuple]:
    return [price(first + offset, value) for offset, value in enumerate(values)]


def build_solar_share_points(solar_pct_by_hour: dict) -> list[tuple]:
    """Build generation points totalling 100 MW per hour, with the given solar percentage and the rest gas."""
    return [
        row
        for offset, pct in solar_pct_by_hour.items()
        for row in (
            build_generation_point(offset, SOLAR, pct),
            build_generation_point(offset, GAS, 100 - pct),
        )
    ]


def path(feed: str, offset: int, filename: str) -> str:
    return d.build_feed_path(feed, str(day(offset)), filename)


def fetch(fetch_id, country, outcome, body_text=None, body_bytes=None) -> tuple:
    return fetch_id, "prices", country, DAY, hour(30), outcome, body_text, body_bytes


FILES = {
    path("prices", 0, "NL.xml"): b"PK3",
    path("prices", 0, "NL.zip"): b"P",
    path("generation", 1, "NL.xml"): b"",
}
INVALID_FEED_PATH = path("prices", 5, "nl.xml")

# Maps each query name to (input tables, expected rows).
CASES = {
    "cheapest_hours": (
        {
            "price_points": [
                *prices(0.1, 0.15, 9, -1),
                price(0, 0.1),
                price(24, 0.2),
                price(4, None),
                price(0, 7, "BE"),
            ]
        },
        [
            ("NL", 3, -1.0, 1, 1),
            ("NL", 0, 0.15, 2, 2),
            ("NL", 1, 0.15, 1, 3),
            ("BE", 0, 7.0, 1, 1),
        ],
    ),
    "feed_coverage": (
        {"bronze_files": d.build_bronze_rows(FILES | {INVALID_FEED_PATH: b"x"})},
        [
            ("prices", "NL", day(0), "landed", 2, 4),
            ("prices", "NL", day(1), "missing", 0, 0),
            ("generation", "NL", day(0), "missing", 0, 0),
            ("generation", "NL", day(1), "landed", 1, 0),
        ],
    ),
    "bronze_inventory": (
        {"bronze_files": d.build_bronze_rows(FILES | {INVALID_FEED_PATH: b"PK"})},
        [
            (path("prices", 0, "NL.xml"), True, "prices", day(0), "NL", "xml", 3, True),
            (
                path("prices", 0, "NL.zip"),
                True,
                "prices",
                day(0),
                "NL",
                "zip",
                1,
                False,
            ),
            (
                path("generation", 1, "NL.xml"),
                True,
                "generation",
                day(1),
                "NL",
                "xml",
                0,
                False,
            ),
            (INVALID_FEED_PATH, False, None, None, None, None, 2, True),
        ],
    ),
    "silver_quality_audit": (
        {
            "price_points": [
                price(0, 1),
                price(0, 1, landed=9),
                price(0, 2),
                price(None, None),
                price(None, None),
            ]
        },
        [("prices", 5, 2, 2), ("generation", 0, 0, 0)],
    ),
    "dq_not_null": (
        {
            "price_points": [price(None, None), price(0, 1)],
            "generation_points": [build_generation_point(1, GAS, None)] * 2,
        },
        [
            ("prices", "datetime_utc", "NL", None, None, None, DAY, hour(0)),
            ("prices", "price_eur_mwh", "NL", None, None, None, DAY, hour(0)),
            *[("generation", "quantity_mw", "NL", hour(1), GAS, None, DAY, hour(0))]
            * 2,
        ],
    ),
    "dq_unique": (
        {
            "price_points": [
                price(0, 1),
                price(0, None),
                price(1, 2),
                price(1, 2),
                price(None, 1),
                price(None, 2),
            ],
            "generation_points": [
                build_generation_point(0, SOLAR, 3),
                build_generation_point(0, SOLAR, -3),
                build_generation_point(0, "b16", 4),
            ],
        },
        [
            ("prices", "NL", hour(0), None, 2, 1.0, 1.0),
            ("generation", "NL", hour(0), SOLAR, 2, -3.0, 3.0),
        ],
    ),
    "dq_relationships": (
        {
            "price_points": [price(23.75, 1), price(None, 1)],
            "generation_points": [
                build_generation_point(0, "", 1),
                build_generation_point(0, "", 1),
                build_generation_point(24, "", 1),
                build_generation_point(None, GAS, 1, "BE"),
            ],
        },
        [
            ("psr_type", "", 2, hour(0), hour(24)),
            ("date_day", "2024-03-31", 1, hour(24), hour(24)),
            ("country", "BE", 1, None, None),
        ],
    ),
    "ingest_run_report": (
        {
            "feed_responses": [
                *[fetch(1, "NL", "ok", "é")] * 2,
                *(
                    fetch(2, "NL", "ok", "ignored", b"abc"),
                    fetch(3, "NL", "failed", "oops"),
                ),
                *(
                    fetch(4, "CH", "no_data"),
                    fetch(5, "BE", "failed"),
                    fetch(6, "DE", "ok"),
                ),
            ]
        },
        [("prices", DAY, 3, 1, 2, 5, "BE,CH")],
    ),
    "dashboard_request_kpis": (
        {
            "price_points": [
                *prices(1e10, 10, first=11),
                *prices(20, 40, first=60),
                price(36, 0.15, "BE"),
            ],
            "generation_points": build_solar_share_points({12: 25}),
            "dashboard_requests": [
                (1, hour(61), ["NL", "NL", None, "be"], 1),
                (2, hour(36), ["BE"], None),
                (3, hour(60), None, 1),
                (4, hour(60), [], 2),
                (5, hour(60), ["NL"], 0),
            ],
        },
        [
            (1, 2, 30.0, None, 14.1),
            (2, 1, 0.2, None, None),
            (3, 2, 10.1, None, 14.1),
            (4, 0, None, None, None),
            (5, 1, 20.0, None, 14.1),
        ],
    ),
    "series_gaps": (
        {
            "price_points": [
                price(21.75, 1),
                price(22, 1),
                price(24, None),
                price(26.5, 1),
            ],
            "generation_points": [
                build_generation_point(0, GAS, 0),
                build_generation_point(2, GAS, 0),
                build_generation_point(1, SOLAR, 1),
            ],
        },
        [
            ("prices", "NL", None, hour(23), hour(26), 3),
            ("generation", "NL", GAS, hour(1), hour(2), 1),
        ],
    ),
    "late_arrival_report": (
        {
            "price_points": [
                price(0, 1, landed=landed, dt=dt)
                for dt, landed in ((0, 54), (0, 54), (1, 53.5), (1, 99))
            ]
        },
        [("prices", "NL", 2, 1, 1, 11.75, 24.0)],
    ),
    "revision_impact": (
        {
            "generation_points": [
                *(
                    build_generation_point(0, SOLAR, 9),
                    build_generation_point(0, SOLAR, 1, landed=1),
                    build_generation_point(0, GAS, 15),
                    build_generation_point(0, GAS, None, landed=2),
                ),
                *(
                    build_generation_point(1, GAS, 0),
                    build_generation_point(1, GAS, -2),
                    build_generation_point(2, GAS, 5),
                    build_generation_point(2, GAS, 5, landed=1),
                ),
            ]
        },
        [
            ("NL", hour(0), 1, 25.0, 16.0, 40.0, 6.3),
            ("NL", hour(1), 1, -2.0, 0.0, None, None),
        ],
    ),
    "market_join_coverage": (
        {
            "price_points": [price(0, None), price(0.25, 1), price(None, 1)],
            "generation_points": build_solar_share_points({0: 5, 24: 5}),
        },
        [("NL", day(0), 1, 1, 0), ("NL", day(1), 0, 0, 1)],
    ),
    "market_asof_mix": (
        {
            "price_points": [
                price(-0.5, 1),
                price(-0.25, 2),
                price(0.5, 9),
                price(0.5, 3, landed=1),
                price(0.75, 4),
            ],
            "generation_points": [
                *build_solar_share_points({-0.25: 30}),
                build_generation_point(0.25, GAS, None),
            ],
        },
        [
            ("NL", hour(-0.5), 1.0, None, None, None),
            ("NL", hour(-0.25), 2.0, hour(-0.25), 100.0, 30.0),
            ("NL", hour(0.5), 3.0, hour(-0.25), 100.0, 30.0),
            ("NL", hour(0.75), 4.0, None, None, None),
        ],
    ),
    "market_calendar_rollup": (
        {
            "price_points": [*prices(1, 3, 8, first=46), price(None, 99)],
            "generation_points": build_solar_share_points({46: 10, 47: 15}),
        },
        [
            ("month", "NL", 2024, 3, 2, 2.0, 1.0, 3.0, 12.5),
            ("month", "NL", 2024, 4, 1, 8.0, 8.0, 8.0, None),
            ("year", "NL", 2024, None, 3, 4.0, 1.0, 8.0, 12.5),
            ("country", "NL", None, None, 3, 4.0, 1.0, 8.0, 12.5),
            ("all", None, None, None, 3, 4.0, 1.0, 8.0, 12.5),
        ],
    ),
    "rolling_daily_trends": (
        {
            "price_points": [*prices(9, 11), price(13 * 24, 20), price(14 * 24, 50)],
            "generation_points": build_solar_share_points({0: 40}),
        },
        [
            ("NL", day(0), 10.0, None, 1, 10.0, 1.41, 40.0),
            ("NL", day(13), 20.0, None, 2, 15.0, 1.41, 40.0),
            ("NL", day(14), 50.0, 30.0, 2, 35.0, None, None),
        ],
    ),
    "cheapest_load_window": (
        {
            "price_points": [
                *prices(9, 0.1, 0.2, 0.3, -0.2, 0.1, first=21),
                price(19, -5.3),
            ]
        },
        [("NL", DAY, hour(22), 0.1, 1.0)],
    ),
    "flexible_load_savings": (
        {"price_points": [*prices(*[1, 5, 6] * 8), *prices(*[0] * 23, first=24)]},
        [("NL", date(2024, 3, 1), 1, 6.0, 24.0, 18.0)],
    ),
    "cheapest_country_by_hour": (
        {
            "price_points": [
                *(*prices(0.1, 5, 1), price(0.5, 0.2)),
                *(price(0, 0.15, "BE"), price(1, 5, "CH"), price(1, -1, "DE")),
            ]
        },
        [
            (hour(0), 2, "BE", 0.15, "BE", 0.15, 0.0),
            (hour(1), 3, "DE", -1.0, "CH", 5.0, 6.0),
        ],
    ),
    "generation_by_type_monthly": (
        {
            "generation_points": [
                *(
                    build_generation_point(offset, GAS, mw)
                    for offset, mw in {0: 10, 0.5: 30, 47: 5, 48: 0}.items()
                ),
                build_generation_point(1, "X", -5),
            ]
        },
        [
            ("NL", date(2024, 3, 1), GAS, "Fossil Gas", 2, 25.0, 30.0, 125.0),
            ("NL", date(2024, 3, 1), "X", "Unknown (X)", 1, -5.0, -5.0, -25.0),
            ("NL", date(2024, 4, 1), GAS, "Fossil Gas", 1, 0.0, 0.0, None),
        ],
    ),
    "price_by_renewable_band": (
        {
            "price_points": prices(-4, 0, 7, 1, 3, 99),
            "generation_points": build_solar_share_points(
                {0: -5, 1: 9.94, 2: 9.95, 3: 90, 4: 120}
            ),
        },
        [("NL", 0, 2, -2.0, 50.0), ("NL", 10, 1, 7.0, 0.0), ("NL", 90, 2, 2.0, 0.0)],
    ),
    "capture_price_by_type": (
        {
            "price_points": prices(10, 30),
            "generation_points": [
                *(
                    build_generation_point(offset, SOLAR, mw)
                    for offset, mw in {0: 2, 0.5: 4, 1: 1, 2: 50}.items()
                ),
                build_generation_point(0, GAS, -1),
            ],
        },
        [
            ("NL", 2024, SOLAR, 4.0, 60.0, 15.0, 20.0, 0.75),
            ("NL", 2024, GAS, -1.0, -10.0, None, 10.0, None),
        ],
    ),
    "greenest_hour_premium": (
        {
            "price_points": prices(-9, 5, 5, 8, 6),
            "generation_points": build_solar_share_points(
                {1: 10, 2: 20, 3: 69.96, 4: 70.04, 5: 99}
            ),
        },
        [("NL", DAY, 1, 3, 3.0, 60.0)],
    ),
    "prices_known_at": (
        {
            "price_points": [
                *(
                    price(0, value, landed=landed)
                    for landed, value in {1: 5, 2: 6, 3: 5, 48: 5, 49: 5, 50: 7}.items()
                ),
                *(
                    price(1, 1, landed=1),
                    price(1, 1, landed=60),
                    price(2, 2, landed=48),
                    price(3, 3, landed=49),
                ),
            ]
        },
        [
            ("NL", hour(0), 3, 5.0, hour(3), hour(50), False),
            ("NL", hour(1), 1, 1.0, hour(1), None, True),
            ("NL", hour(2), 1, 2.0, hour(48), None, True),
        ],
    ),
    "dashboard_from_marts": (
        {
            "price_points": [*prices(10, 20, first=-253), price(-999, 1, "BE")],
            "generation_points": build_solar_share_points({-252: 30}),
        },
        [
            *(
                ("countries", *country, *[None] * 4)
                for country in (("BE", "Belgium"), ("NL", "Netherlands"))
            ),
            ("kpis", *[None] * 4, "avg_price_eur_mwh", 20.0),
            ("kpis", *[None] * 4, "avg_renewable_share_pct", 30.0),
            ("kpis", *[None] * 4, "avg_volatility", 7.1),
            ("charts", "NL", "Netherlands", hour(-252), None, "price_eur_mwh", 20.0),
            (
                "charts",
                "NL",
                "Netherlands",
                hour(-252),
                None,
                "renewable_share_pct",
                30.0,
            ),
            ("daily", "NL", "Netherlands", None, day(-11), "avg_price_eur_mwh", 15.0),
            ("daily", "NL", "Netherlands", None, day(-11), "min_price_eur_mwh", 10.0),
            ("daily", "NL", "Netherlands", None, day(-11), "max_price_eur_mwh", 20.0),
            ("daily", "NL", "Netherlands", None, day(-11), "price_volatility", 7.07),
            (
                "daily",
                "NL",
                "Netherlands",
                None,
                day(-11),
                "avg_renewable_share_pct",
                30.0,
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    data_dir = write_inputs(tmp_path, production_types=PRODUCTION_TYPES, **tables)
    assert_same_rows(all_queries()[name](spark, data_dir), expected)
