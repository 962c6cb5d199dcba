"""Handwritten bronze test files and the expected gold tables, calculated manually."""

from datetime import date, datetime
from pathlib import Path

from powermarket.session import register_pickle_by_value
from tests.support import documents as d
from tests.support.tables import at

register_pickle_by_value(__name__)
register_pickle_by_value(d.__name__)

_SUNDAY = "2024-01-07T00:00Z"

FILES = {
    d.build_feed_path("prices", "2024-01-05", "NL.xml"): d.document(
        d.price_series({1: 80}, start="2024-01-05T23:00Z")
    ),
    d.build_feed_path("prices", "2024-01-06", "NL.xml"): d.document(
        d.price_series(
            {1: 80, 2: 40, 3: -10, 4: None, 5: 60}, start="2024-01-05T23:00Z"
        )
    ),
    d.build_feed_path("prices", "2024-01-06", "BE.zip"): d.archive(
        d.document(d.price_series({1: 50}, resolution="PT15M")),
        d.document(d.price_series({2: 70}, resolution="PT15M")),
    ),
    d.build_feed_path("prices", "2024-01-07", "CH.xml"): d.document(
        d.price_series({1: 90, 2: 100}, start=_SUNDAY, resolution="PT30M"),
        d.price_series({1: 999}, start=_SUNDAY, resolution="PT5M"),
    ),
    d.build_feed_path("prices", "2024-01-07", "DE.xml"): d.document(
        d.price_series({1: 30, 2: 20}, start=_SUNDAY, resolution="P1D")
    ),
    d.build_feed_path("prices", "2024-01-07", "FR.xml"): b"<Document>cut on purpose",
    d.build_feed_path("prices", "2024-01-07", "nl.xml"): d.document(
        d.price_series({1: 999})
    ),
    d.build_feed_path("generation", "2024-01-06", "NL.xml"): d.document(
        d.generation_series("B19", {1: 100, 2: 300, 3: 50}),
        d.generation_series("B04", {1: 300, 2: 100}),
        d.generation_series("B10", {1: 500}, "<outBiddingZone_Domain.mRID/>"),
        d.generation_series(None, {1: 7}),
    ),
    d.build_feed_path("generation", "2024-01-06", "BE.xml"): d.document(
        *(
            d.generation_series(code, {1: mw})
            for code, mw in {"B10": 10, "B17": 100, "B25": 50}.items()
        )
    ),
    d.build_feed_path("generation", "2024-01-07", "CH.xml"): d.document(
        d.generation_series("B12", {1: 0}, start=_SUNDAY, resolution="PT30M"),
        d.generation_series("B14", {2: 200}, start=_SUNDAY, resolution="PT30M"),
    ),
}

HOURLY_MARKET = [
    ("BE", at("2024-01-06T00:00"), 50, 160, 10, 6.3),
    ("BE", at("2024-01-06T00:15"), 70, None, None, None),
    ("CH", at("2024-01-07T00:00"), 90, 0, 0, None),
    ("CH", at("2024-01-07T00:30"), 100, 200, 0, 0),
    ("DE", at("2024-01-07T00:00"), 30, None, None, None),
    ("DE", at("2024-01-08T00:00"), 20, None, None, None),
    ("NL", at("2024-01-05T23:00"), 80, None, None, None),
    ("NL", at("2024-01-06T00:00"), 40, 400, 100, 25),
    ("NL", at("2024-01-06T01:00"), -10, 400, 300, 75),
    ("NL", at("2024-01-06T03:00"), 60, None, None, None),
]

DAILY_SUMMARY = [
    ("BE", date(2024, 1, 6), 60, 50, 70, 14.14, 6.3),
    ("CH", date(2024, 1, 7), 95, 90, 100, 7.07, 0),
    ("DE", date(2024, 1, 7), 30, 30, 30, None, None),
    ("DE", date(2024, 1, 8), 20, 20, 20, None, None),
    ("NL", date(2024, 1, 5), 80, 80, 80, None, None),
    ("NL", date(2024, 1, 6), 30, -10, 60, 36.06, 50),
]


def client(kind: str, country: str, start: datetime, _end: datetime) -> bytes | None:
    """Stub the data provider by returning the matching content from ``FILES``, or None."""
    candidates = (
        d.build_feed_path(kind, str(start.date()), f"{country}.{ext}")
        for ext in ("xml", "zip")
    )
    return next((FILES[path] for path in candidates if path in FILES), None)


def write_folder(root: Path, files: dict[str, bytes] = FILES) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
