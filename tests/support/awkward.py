"""A small synthetic dataset with far more data quality issues than real feeds.

It includes frequent nulls, duplicates and revisions, unaligned and pre-1970 timestamps, unusual country codes,
and deliberately corrupted files. Values come from short lists so that ties and rounding midpoints are common.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import documents as d
from tests.support.tables import at

PRODUCTION_TYPES = [
    ("B04", "Fossil Gas", False),
    ("B10", "Hydro Pumped Storage", True),
    ("B14", "Nuclear", False),
    ("B16", "Solar", True),
]

_PRICES = [
    -20.0,
    -0.3,
    -0.005,
    0.0,
    0.1,
    0.2,
    0.3,
    1.005,
    2.675,
    10.0,
    10.01,
    10.015,
    12.5,
    15.0,
]
_QUANTITIES = [
    -0.3,
    -7.0,
    0.0,
    0.1,
    0.2,
    0.7,
    1.0,
    1.5,
    15.0,
    15.0,
    79.0,
    100.0,
    1500.0,
]
_TYPES = ["B04", "B10", "B16", "b16", ""]
_LANDING_TIMES = [
    at(f"2024-{text}")
    for text in (
        "03-30T06",
        "03-30T07",
        "03-31T23:59",
        "04-01T00",
        "04-01T06",
        "04-03T06",
    )
]

# Country, start timestamp, number of days, and the price and quantity intervals in minutes.
_TIME_RANGES = [
    ("NL", "2024-03-15T00:00", 19, 15, 60),
    ("BE", "2024-03-17T00:00", 17, 60, 30),
    ("CH", "2023-10-27T22:00", 4, 30, 15),
    ("CH", "2024-03-26T00:00", 7, 60, 60),
    ("NA", "2023-12-29T00:00", 6, 60, 60),
    ("nl", "2024-03-29T00:07", 4, 20, 20),
    ("NL ", "1969-12-30T00:00", 4, 60, 60),
    ("", "2024-03-10T00:00", 24, 1440, 1440),
    ("a/b=1%", "2024-03-30T00:00", 3, 60, None),
    ("01", "2020-02-28T00:00", 3, None, 60),
]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "price_points": _points(rng, 3, [()], _PRICES),
        "generation_points": _points(rng, 4, [(code,) for code in _TYPES], _QUANTITIES),
        "production_types": PRODUCTION_TYPES,
        "bronze_files": _generate_bronze_files(rng),
        "feed_responses": _generate_feed_responses(rng),
        "dashboard_requests": _generate_dashboard_requests(rng),
    }


def _points(
    rng: random.Random,
    interval_index: int,
    series_keys: list[tuple],
    values: list[float],
) -> list[tuple]:
    rows = []
    for time_range in _TIME_RANGES:
        country, start, days, interval = *time_range[:3], time_range[interval_index]
        for minutes in range(0, days * 1440, interval) if interval else ():
            timestamp = at(start) + timedelta(minutes=minutes)
            row_counts = [0, 0, 1, 1, 2] if timestamp.day % 3 == 0 else [1, 1, 1, 2, 5]
            for key in series_keys:
                for _ in range(rng.choice(row_counts)):
                    value = 900.0 if rng.random() < 0.005 else rng.choice(values)
                    nullable_fields = (
                        None if rng.random() < 0.01 else field
                        for field in (timestamp, value)
                    )
                    rows.append(
                        (
                            country,
                            next(nullable_fields),
                            *key,
                            next(nullable_fields),
                            timestamp.date(),
                            rng.choice(_LANDING_TIMES),
                        )
                    )
    return rows + rng.sample(rows, 200)


def _get_dates() -> list[date]:
    return [date(2024, 3, 26) + timedelta(days=offset) for offset in range(9)]


def _generate_document(rng: random.Random, kind: str, day: date) -> bytes:
    def generate_points() -> dict:
        values = _PRICES if kind == "prices" else _QUANTITIES
        return {
            position: rng.choice([None, *values])
            for position in rng.sample(range(1, 30), 8)
        }

    def generate_timing() -> dict:
        start = rng.choice(
            [f"{day}T00:00Z"] * 5 + [f"{day}T01:00:00+01:00", f"{day}T00:00", ""]
        )
        return {
            "start": start,
            "resolution": rng.choice(["PT60M"] * 5 + ["PT15M", "P1D", "PT1H"]),
        }

    if kind == "prices":
        xml = d.document(
            *(d.price_series(generate_points(), **generate_timing()) for _ in range(2))
        )
    else:
        markers = ["", "", "", "<outBiddingZone_Domain.mRID/>"]
        codes = [*_TYPES, None]
        xml = d.document(
            *(
                d.generation_series(
                    c, generate_points(), rng.choice(markers), **generate_timing()
                )
                for c in codes
            )
        )
    invalid_position_xml = xml.replace(b"<position>", b"<position>x", 1)
    corrupt_variants = [
        xml[: len(xml) // 2],
        xml.replace(b"urn", b"\xe9rn"),
        invalid_position_xml,
        b"",
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.15 else xml


def _generate_payload(rng: random.Random, kind: str, day: date) -> bytes:
    if rng.random() < 0.7:
        return _generate_document(rng, kind, day)
    zip_bytes = d.archive(*(_generate_document(rng, kind, day) for _ in range(3)))
    return zip_bytes[:-40] if rng.random() < 0.15 else zip_bytes


def _generate_bronze_files(rng: random.Random) -> list[tuple]:
    rows = []
    for kind in ("prices", "generation"):
        for day in _get_dates():
            for name in rng.sample(
                ["NL.xml", "NL.zip", "BE.xml", "NA.zip", "nl.xml", "NL.xml.tmp"], 4
            ):
                file = {
                    d.build_feed_path(kind, str(day), name): _generate_payload(
                        rng, kind, day
                    )
                }
                rows += d.build_bronze_rows(file, rng.choice(_LANDING_TIMES))
    invalid_paths = [
        d.build_feed_path("prices", "2024-02-30", "NL.xml"),
        d.build_feed_path("prices", "2024-03-26", "NL.xml\n"),
        "P",
    ]
    return rows + d.build_bronze_rows(dict.fromkeys(invalid_paths, b"P"))


def _generate_feed_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in rng.sample(range(1000), 110):
        kind = rng.choice(["prices", "generation"])
        day = rng.choice(_get_dates())
        payload = _generate_payload(rng, kind, day)
        bodies = rng.choice(
            [(None, payload)] * 4
            + [(payload.decode("latin-1"), None), ("é", b""), (None, None)]
        )
        outcome = rng.choice(["ok", "ok", "ok", "no_data", "failed"])
        country = rng.choice(["NL", "NL", "BE", "CH"])
        rows.append(
            (fetch_id, kind, country, day, rng.choice(_LANDING_TIMES), outcome, *bodies)
        )
    return rows + rng.sample(rows, 15)


def _generate_dashboard_requests(rng: random.Random) -> list[tuple]:
    country_filters = [
        None,
        [],
        ["NL"],
        ["NL", "NL", "BE"],
        [None],
        ["nl", "XX", None, ""],
        ["all"],
        ["CH", "NL "],
    ]

    def generate_timestamp() -> datetime:
        return at("2024-03-14T00:00") + timedelta(
            minutes=rng.choice([1, 15, 1440]) * rng.randrange(2000) % 31680
        )

    return [
        (
            request_id,
            generate_timestamp(),
            rng.choice(country_filters),
            rng.choice([None, 1, 2, 7, 30]),
        )
        for request_id in range(150)
    ]
