"""Incremental ingestion, upserts and file loads across multiple runs, including reruns and interruptions."""

from datetime import date

import pytest

from powermarket import schemas
from powermarket.operators import versions
from powermarket.plans import bronze, file_load, upsert
from tests.support import documents as d
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.faults import stopped_at, get_file_mtimes
from tests.support.tables import at, create_dataframe

JANUARY, MARCH, MAY = (at(f"2024-0{month}-06T00:00") for month in (1, 3, 5))
EARLY, MIDDLE, LATE = (at(f"2024-06-0{day}T06:00") for day in (1, 2, 3))
DAY = date(2024, 1, 6)


def build_response(
    fetch_id: int, body: bytes | None, day: date = DAY, when=MIDDLE, outcome: str = "ok"
) -> tuple:
    return fetch_id, "prices", "NL", day, when, outcome, None, body


def land(lake, *responses: tuple) -> None:
    bronze.land(lake, create_dataframe(lake.spark, responses, schemas.FEED_RESPONSES))


def build_price_file(*points: tuple) -> bytes:
    """Build a price document with one series per (timestamp, price) pair."""
    series = (
        d.price_series({1: price}, start=start.isoformat() if start else "")
        for start, price in points
    )
    return d.document(*series)


def test_landing_keeps_latest_fetch_per_path_regardless_of_arrival_order(lake):
    land(
        lake,
        build_response(5, b"first"),
        build_response(6, b"PK archive"),
        build_response(7, b"other", date(2024, 1, 7)),
    )
    unaffected_mtimes = get_file_mtimes(f"{lake.files.path}/utc_day=20240107")
    land(
        lake,
        build_response(8, b"\xff same second"),
        build_response(9, b"failed", outcome="failed"),
        build_response(10, None),
    )
    land(lake, build_response(11, b"older", when=EARLY), build_response(5, b"first"))

    expected = [
        (8, "xml", b"\xff same second"),
        (6, "zip", b"PK archive"),
        (7, "xml", b"other"),
    ]
    assert_same_rows(lake.files.read().select("fetch_id", "ext", "content"), expected)
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(lake.files.path).items()
    )


def test_landing_does_not_rewrite_files_for_new_paths_duplicates_or_stale_fetches(lake):
    land(lake, build_response(5, b"first"))
    mtimes_before = get_file_mtimes(lake.files.path)
    land(lake, build_response(5, b"first"), build_response(4, b"stale"))
    assert get_file_mtimes(lake.files.path) == mtimes_before

    land(
        lake,
        build_response(5, b"first"),
        build_response(6, b"next day", date(2024, 1, 7)),
    )
    assert mtimes_before.items() < get_file_mtimes(lake.files.path).items()
    assert_same_rows(lake.files.read().select("content"), [(b"first",), (b"next day",)])


@pytest.mark.parametrize("method", ["replace", "append"])
def test_landing_recovers_from_interrupted_write(lake, method):
    land(
        lake,
        build_response(1, b"replaced"),
        build_response(2, b"kept", date(2024, 1, 5)),
    )
    second_batch = build_response(3, b"revised", when=LATE), build_response(
        4, b"new", date(2024, 1, 7)
    )
    with stopped_at(method, lake.files):
        land(lake, *second_batch)
    land(lake, *second_batch)
    assert_same_rows(
        lake.files.read().select("content"), [(b"kept",), (b"revised",), (b"new",)]
    )


def test_upsert_recovers_from_interruption_and_is_idempotent(spark, lake):
    def build_points_df(*rows):
        return create_dataframe(
            spark, [(*row[:3], DAY, row[3]) for row in rows], schemas.PRICE_POINTS
        )

    initial_rows = [
        (country, JANUARY, 10.0, MIDDLE) for country in ("AT", "BE", "CH", "DE", "NL")
    ]
    upsert.upsert_prices(
        lake, build_points_df(*initial_rows, ("NL", MARCH, 10.0, MIDDLE)), merge_no=1
    )
    unaffected_mtimes = get_file_mtimes(
        f"{lake.current_prices.path}/utc_month=202403/country=NL"
    )
    updates_df = build_points_df(
        ("AT", JANUARY, 99.0, EARLY),
        ("BE", JANUARY, 10.0, MIDDLE),
        ("CH", JANUARY, 11.0, MIDDLE),
        ("DE", JANUARY, None, LATE),
        ("NL", JANUARY, 5.0, LATE),
        ("NL", MAY, 7.0, EARLY),
        ("NL", None, 8.0, LATE),
    )
    with stopped_at("replace", lake.current_prices):
        upsert.upsert_prices(lake, updates_df, merge_no=2)
    for _ in range(2):
        upsert.upsert_prices(lake, updates_df, merge_no=2)
        assert_same_rows(
            versions.build_merge_report(lake.current_prices.read(), merge_no=2),
            [
                ("AT", JANUARY, 10.0, MIDDLE, "kept"),
                ("BE", JANUARY, 10.0, MIDDLE, "kept"),
                ("CH", JANUARY, 11.0, MIDDLE, "updated"),
                ("DE", JANUARY, 10.0, MIDDLE, "kept"),
                ("NL", JANUARY, 5.0, LATE, "updated"),
                ("NL", MARCH, 10.0, MIDDLE, "kept"),
                ("NL", MAY, 7.0, EARLY, "inserted"),
            ],
        )
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items()
        <= get_file_mtimes(lake.current_prices.path).items()
    )


@pytest.fixture
def loaded(lake, production_types):
    """Return a lake preloaded with two files that contain the same January price."""
    first_response = build_response(
        1, build_price_file((JANUARY, 10), (MARCH, 30), (None, 5))
    )
    land(
        lake,
        first_response,
        build_response(2, build_price_file((JANUARY, 10)), date(2024, 1, 5)),
    )
    assert file_load.load_changed_files(lake, production_types) == 1
    return lake


def get_ledger_statuses(lake, run_no):
    return sorted_rows(file_load.build_ledger_report(lake, run_no).drop("path"))


def test_load_is_noop_when_no_files_changed(loaded, production_types):
    mtimes_before = get_file_mtimes(f"{loaded.silver}/..")
    run_no = file_load.load_changed_files(loaded, production_types)
    assert get_ledger_statuses(loaded, run_no) == [
        (1, "unchanged", 3, False),
        (2, "unchanged", 1, False),
    ]
    assert get_file_mtimes(f"{loaded.silver}/..") == mtimes_before


def test_new_file_appends_only_rows_missing_from_silver(loaded, production_types):
    mtimes_before = get_file_mtimes(loaded.silver)
    land(
        loaded,
        build_response(
            3,
            build_price_file((JANUARY, 10), (JANUARY, 11), (None, 5)),
            date(2024, 1, 7),
        ),
    )
    run_no = file_load.load_changed_files(loaded, production_types)

    assert get_ledger_statuses(loaded, run_no)[-1] == (3, "new", 3, False)
    expected = [
        ("NL", JANUARY, 10.0),
        ("NL", JANUARY, 11.0),
        ("NL", MARCH, 30.0),
        ("NL", None, 5.0),
    ]
    assert_same_rows(loaded.prices.read(), expected)
    assert_same_rows(loaded.hourly_market.read().select(schemas.PRICES.names), expected)
    assert mtimes_before.items() <= get_file_mtimes(loaded.silver).items()


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("replace", "file_points"),
        ("replace", "prices"),
        ("append", "file_points"),
        ("append", "prices"),
    ],
)
def test_load_recovers_from_interrupted_delete_or_append(
    loaded, production_types, method, table
):
    land(loaded, build_response(3, build_price_file((MARCH, 31), (MAY, 50)), when=LATE))
    with stopped_at(method, getattr(loaded, table)):
        file_load.load_changed_files(loaded, production_types, with_gold=False)
    run_no = file_load.load_changed_files(loaded, production_types, with_gold=False)

    assert get_ledger_statuses(loaded, run_no) == [
        (2, "unchanged", 1, False),
        (3, "rewritten", 2, False),
    ]
    expected = [("NL", JANUARY, 10.0), ("NL", MARCH, 31.0), ("NL", MAY, 50.0)]
    assert_same_rows(loaded.prices.read(), expected)
    assert_same_rows(
        loaded.file_points.read().select("country", "datetime_utc", "point_value"),
        expected,
    )


def test_rewritten_file_deletes_rows_not_present_in_other_files(
    loaded, production_types
):
    land(loaded, build_response(3, b"<cut on purpose", when=LATE))
    run_no = file_load.load_changed_files(loaded, production_types)

    assert get_ledger_statuses(loaded, run_no) == [
        (2, "unchanged", 1, False),
        (3, "rewritten", 0, True),
    ]
    assert_same_rows(loaded.prices.read(), [("NL", JANUARY, 10.0)])
    assert_same_rows(
        loaded.hourly_market.read(), [("NL", JANUARY, 10.0, None, None, None)]
    )
    assert_same_rows(loaded.daily_summary.read().select("date"), [(DAY,)])
    assert loaded.parse_errors.read().count() == 1


def test_rewrite_after_interrupted_load_removes_partially_loaded_version(
    loaded, production_types
):
    land(loaded, build_response(3, build_price_file((MAY, 50)), when=LATE))
    with stopped_at("replace", loaded.hourly_market):
        file_load.load_changed_files(loaded, production_types)
    land(loaded, build_response(4, build_price_file((MARCH, 31)), when=LATE))
    run_no = file_load.load_changed_files(loaded, production_types)

    assert get_ledger_statuses(loaded, run_no) == [
        (2, "unchanged", 1, False),
        (4, "rewritten", 1, False),
    ]
    expected = [("NL", JANUARY, 10.0), ("NL", MARCH, 31.0)]
    assert_same_rows(loaded.prices.read(), expected)
    assert_same_rows(loaded.hourly_market.read().select(schemas.PRICES.names), expected)
    assert_same_rows(
        loaded.daily_summary.read().select("avg_price_eur_mwh"), [(10.0,), (31.0,)]
    )
