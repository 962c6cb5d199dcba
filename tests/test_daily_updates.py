"""Tests that updates in the incremental queries' partition layout read and write only the changed days."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from powermarket import schemas
from powermarket.operators import silver
from powermarket.operators.dashboard import ViewFilter
from powermarket.plans import backfill, drift, refresh, star_schema, upsert
from powermarket.plans.serving import Panels
from powermarket.sources.inputs import Inputs
from powermarket.sources.lake import Lake
from powermarket.sources.warehouse import Warehouse
from powermarket.streaming import ingestion, market
from tests.support import documents as d
from tests.support import golden
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import corrupt_file, stopped_at, get_file_mtimes
from tests.support.tables import append_part_file, at, create_dataframe

LANDED_AT = at("2024-06-01T06:00")
TODAY = date(2024, 3, 15)
HISTORICAL_DATES = [TODAY - timedelta(days=days_ago) for days_ago in (400, 200, 40, 5)]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


def noon(day: date):
    return at(f"{day}T12:00")


def build_price_file(day: date, price: float) -> bytes:
    return d.document(d.price_series({1: price}, start=f"{day}T12:00Z"))


def build_daily_batch(day: date) -> dict[str, list[tuple]]:
    """Build one day of rows for each streaming source table."""
    return {
        "bronze_files": d.build_bronze_rows(
            {
                d.build_feed_path("prices", str(day), "NL.xml"): d.archive(
                    build_price_file(day, 10), b"<cut"
                )
            }
        ),
        "feed_responses": [
            (day.toordinal(), "prices", "NL", day, noon(day), "failed", None, None)
        ],
        "price_points": [("NL", noon(day), 10.0, day, LANDED_AT)],
        "generation_points": [("NL", noon(day), "B16", 5.0, day, LANDED_AT)],
    }


STREAMS = {
    "files": lambda read_stream, types, *sink_args: ingestion.files_to_gold(
        read_stream("bronze_files"), types, *sink_args
    ),
    "status": lambda read_stream, _types, *sink_args: ingestion.feed_status(
        read_stream("feed_responses"), *sink_args
    ),
    "generation": lambda read_stream, types, *sink_args: ingestion.generation_to_silver(
        read_stream("generation_points"), types, *sink_args
    ),
    "windows": lambda read_stream, _types, *sink_args: market.sliding_prices(
        read_stream("price_points"), *sink_args
    ),
    "market": lambda read_stream, *args: market.current_market(
        read_stream("price_points"), read_stream("generation_points"), *args
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_single_day_batch_prunes_other_partitions(
    spark, lake, production_types, tmp_path, name
):
    def append_and_run_stream(days: list[date]) -> None:
        for table in build_daily_batch(TODAY):
            append_part_file(
                tmp_path / "arriving",
                table,
                [row for day in days for row in build_daily_batch(day)[table]],
            )
        read_stream = Inputs(spark, str(tmp_path / "arriving")).stream
        STREAMS[name](
            read_stream, production_types, lake, str(tmp_path / "checkpoint")
        ).awaitTermination()

    append_and_run_stream(HISTORICAL_DATES)
    partition_files = [
        file for file in get_file_mtimes(tmp_path / "lake") if "/utc_" in str(file)
    ]
    historical_files = [
        file for file in partition_files if "utc_month=202403" not in file.parts
    ]
    for file in historical_files:
        corrupt_file(file)
    mtimes_before = get_file_mtimes(tmp_path / "lake")
    append_and_run_stream([TODAY])
    mtimes_after = get_file_mtimes(tmp_path / "lake")
    assert (
        len(historical_files) >= 3
        and mtimes_after != mtimes_before
        and all(mtimes_after[file] == mtimes_before[file] for file in historical_files)
    )


def test_upsert_rewrites_only_affected_country_days(spark, lake):
    def build_points_df(price: float, *keys: tuple):
        return create_dataframe(
            spark,
            [(country, noon(day), price, day, LANDED_AT) for country, day in keys],
            schemas.PRICE_POINTS,
        )

    keys = [
        (country, day)
        for country in ("BE", "NL")
        for day in (date(2024, 1, 5), date(2024, 1, 6))
    ]
    upsert.upsert_prices(
        lake, build_points_df(1.0, *keys, ("NL", date(2024, 1, 7))), merge_no=1
    )
    mtimes_before = get_file_mtimes(lake.current_prices.path)
    upsert.upsert_prices(lake, build_points_df(2.0, keys[0], keys[3]), merge_no=2)
    changed_partitions = {
        Path(*file.parts[-3:-1])
        for file, _ in mtimes_before.items()
        ^ get_file_mtimes(lake.current_prices.path).items()
    }
    assert changed_partitions == {
        Path("current_prices/utc_day=20240105"),
        Path("current_prices/utc_day=20240106"),
    }
    assert [row[2] for row in sorted(collect_rows(lake.current_prices.read()))] == [
        2.0,
        1.0,
        1.0,
        2.0,
        1.0,
    ]
    assert [row.changed_by for row in sorted(lake.current_prices.read().collect())] == [
        2,
        1,
        1,
        2,
        1,
    ]


def test_incremental_run_propagates_deletes_to_all_layers_after_interruption(
    spark, lake, production_types, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "daily_updates")
    january_day = date(2024, 1, 6)

    def run_incremental(*fetches: tuple) -> refresh.UpdateReport:
        rows = [
            (fetch_id, "prices", country, day, LANDED_AT, "ok", None, body)
            for fetch_id, country, day, body in fetches
        ]
        return refresh.incremental_run(
            lake,
            warehouse,
            production_types,
            create_dataframe(spark, rows, schemas.FEED_RESPONSES),
        )

    initial_keys = ("NL", HISTORICAL_DATES[0]), ("BE", january_day), ("NL", TODAY)
    run_incremental(
        *((1, country, day, build_price_file(day, 10)) for country, day in initial_keys)
    )
    historical_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if "=202302" in str(file)
    }
    refetches = (2, "BE", january_day, b""), (
        3,
        "NL",
        TODAY,
        build_price_file(TODAY, 30),
    )
    with stopped_at("replace", warehouse.dated("fct_hourly_market")):
        run_incremental(*refetches)
    report = run_incremental(*refetches)

    assert (
        report.n_country_days,
        report.n_count_mismatches,
        set(report.test_failures.values()),
    ) == (2, 0, {0})
    for name in ("hourly_market", "fct_hourly_market"):
        assert_same_rows(
            warehouse.table(name).select("country", "price_eur_mwh"),
            [("NL", 10.0), ("NL", 30.0)],
        )
    assert_same_rows(warehouse.table("dim_country"), [("NL", "Netherlands")])
    assert_same_rows(
        warehouse.table("dim_date").select("date_day"),
        [(HISTORICAL_DATES[0],), (TODAY,)],
    )
    assert star_schema.reconcile_load(lake, warehouse).filter("NOT matches").isEmpty()
    mtimes_after_retry = get_file_mtimes(tmp_path)
    assert (
        len(historical_mtimes) >= 9
        and historical_mtimes.items() <= mtimes_after_retry.items()
    )
    assert (
        run_incremental(*refetches).n_country_days == 0
        and get_file_mtimes(tmp_path) == mtimes_after_retry
    )

    for file in historical_mtimes:
        corrupt_file(file)
    panels = Panels(warehouse, ViewFilter(now=noon(TODAY)))
    assert collect_rows(panels.charts()) == [("NL", noon(TODAY), 30.0, None)]
    item_counts = dict(panels.items().groupBy("panel").count().collect())
    assert item_counts == {"countries": 1, "kpis": 3, "charts": 2, "daily": 5}
    assert collect_rows(Panels(warehouse, ViewFilter([])).items()) == [
        ("countries", "NL", "Netherlands", *[None] * 4)
    ]


def test_backfill_from_directory_replaces_only_days_with_source_files(
    spark, lake, tmp_path
):
    days = [date(2024, 1, day) for day in range(1, 6)]
    contents = dict(
        zip(
            days,
            [
                build_price_file(days[0], 99),
                build_price_file(days[4], 20),
                b"",
                None,
                b"<cut",
            ],
            strict=True,
        )
    )
    files = {
        d.build_feed_path("prices", str(day), "NL.xml"): body
        for day, body in contents.items()
        if body is not None
    }
    table = lake.points("prices")
    table.overwrite(
        create_dataframe(
            spark,
            [("NL", noon(day), 1.0, day, LANDED_AT) for day in days],
            schemas.PRICE_POINTS,
        )
    )
    out_of_range_mtimes = get_file_mtimes(f"{table.path}/utc_day=20240101")

    bronze_dir = golden.write_folder(tmp_path / "raw", files)
    with stopped_at("replace", table):
        backfill.backfill(lake, bronze_dir, "prices", days[1], days[4])
    for source in (
        bronze_dir,
        create_dataframe(spark, d.build_bronze_rows(files), schemas.BRONZE_FILES),
    ):
        replaced_df = backfill.backfill(lake, source, "prices", days[1], days[4])
        assert_same_rows(
            replaced_df,
            [
                ("NL", days[i], 1, len(contents[days[i]]), int(i == 4))
                for i in (1, 2, 4)
            ],
        )
        assert_same_rows(
            table.read().select("dt", "price_eur_mwh"),
            [(days[0], 1.0), (days[1], 20.0), (days[3], 1.0)],
        )
    assert out_of_range_mtimes.items() <= get_file_mtimes(table.path).items()
    assert_same_rows(
        lake.parse_errors.read().select("dt", "reason"), [(days[4], "xml")]
    )


def test_drift_audit_records_stored_and_rebuilt_values(spark, lake):
    content = d.document(
        d.price_series({1: 1, 2: 2, 3: 3}), d.price_series({1: 7}, start="")
    )
    files_df = create_dataframe(
        spark,
        d.build_bronze_rows(
            {d.build_feed_path("prices", "2024-01-06", "NL.xml"): content}
        ),
        schemas.BRONZE_FILES,
    )
    hours = [at(f"2024-01-06T0{hour}:00") for hour in range(4)]
    points = [
        (hours[0], 1.0),
        (hours[0], 1.0),
        (hours[1], 2.0),
        (hours[1], None),
        (hours[3], 4.0),
        (None, 8.0),
    ]
    prices_df = create_dataframe(
        spark,
        [("NL", *point, TODAY, LANDED_AT) for point in points],
        schemas.PRICE_POINTS,
    )
    counts_df = drift.audit_drift(
        lake,
        files_df,
        silver.union_feeds(
            prices_df, create_dataframe(spark, [], schemas.GENERATION_POINTS)
        ),
    )
    assert_same_rows(
        counts_df,
        [
            ("prices", "NL", date(2024, 1, 6), 1, 1, 1, 1),
            ("prices", "NL", None, 0, 1, 0, 0),
        ],
    )
    assert_same_rows(
        lake.drift.read().drop("kind", "country", "psr_type"),
        [
            (hours[1], "different", 2.0, True, True),
            (hours[1], "different", None, True, False),
            (hours[2], "only_rebuilt", 3.0, False, True),
            (hours[3], "only_stored", 4.0, True, False),
            (None, "different", 7.0, False, True),
            (None, "different", 8.0, True, False),
        ],
    )
