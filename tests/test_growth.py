"""Scalability tests: file count is independent of country count, and more rows mean more tasks, not larger ones."""

import re
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from powermarket import schemas, session
from powermarket.functions.frames import unseen
from powermarket.operators import quality, silver, versions
from powermarket.plans import backfill, bronze, drift, file_load, gold, upsert
from powermarket.plans.country_days import CountryDays
from powermarket.queries.registry import all_queries
from powermarket.sources.inputs import Inputs, standard_production_types
from powermarket.sources.lake import Lake
from powermarket.sources.table import Table
from powermarket.streaming import ingestion, market
from tests.support import documents as d
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at, get_file_mtimes
from tests.support.tables import (
    append_part_file,
    create_arrow_table,
    at,
    create_dataframe,
    write_inputs,
)

COUNTRIES = ("BE", "FR", "NL")
DAYS = (date(2024, 1, 5), date(2024, 1, 6))
KEYS = [(country, day) for country in COUNTRIES for day in DAYS]
REVISED_KEY = ("NL", DAYS[1])
LANDED_AT = at("2024-06-01T06:00")
N_COPIES = 600_000
DAY_PARTITIONS = ["utc_day=20240105", "utc_day=20240106"]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture
def types(spark):
    return standard_production_types(spark)


def noon(day: date):
    return at(f"{day}T12:00")


def prices(price: float, *keys: tuple) -> list[tuple]:
    return [(country, noon(day), price, day, LANDED_AT) for country, day in keys]


def build_generation_points(quantity: float, *keys: tuple) -> list[tuple]:
    return [
        (country, noon(day), "B16", quantity, day, LANDED_AT) for country, day in keys
    ]


def build_price_file(day: date, price: float) -> bytes:
    return d.document(d.price_series({1: price}, start=f"{day}T12:00Z"))


def build_price_files(price: float, *keys: tuple) -> list[tuple]:
    return d.build_bronze_rows(
        {
            d.build_feed_path("prices", str(day), f"{country}.xml"): build_price_file(
                day, price
            )
            for country, day in keys
        }
    )


def get_file_partitions(table: Table) -> list[str]:
    published_files = (
        file for file in get_file_mtimes(table.path) if "_staging" not in file.parts
    )
    return sorted(str(file.parent.relative_to(table.path)) for file in published_files)


def assert_one_revision_in_day_partitions(table: Table, column: str) -> None:
    expected = [
        (country, noon(day), 2.0 if (country, day) == REVISED_KEY else 1.0)
        for country, day in KEYS
    ]
    assert_same_rows(table.read().select("country", "datetime_utc", column), expected)
    assert get_file_partitions(table) == DAY_PARTITIONS


def test_price_upsert_writes_one_file_per_day_and_preserves_other_countries_on_retry(
    spark, lake
):
    upsert.upsert_prices(
        lake,
        create_dataframe(spark, prices(1.0, *KEYS), schemas.PRICE_POINTS),
        merge_no=1,
    )
    updates_df = create_dataframe(spark, prices(2.0, REVISED_KEY), schemas.PRICE_POINTS)
    with stopped_at("replace", lake.current_prices):
        upsert.upsert_prices(lake, updates_df, merge_no=2)
    upsert.upsert_prices(lake, updates_df, merge_no=2)
    assert_one_revision_in_day_partitions(lake.current_prices, "price_eur_mwh")


def test_country_days_flag_distinguishes_adjacent_dates(spark, lake):
    dates = [
        None,
        *(date(1970, 1, 1) + timedelta(days=offset) for offset in range(-130, 130)),
    ]
    rows = [
        (country, day, day_index % 3 == country_index)
        for country_index, country in enumerate(COUNTRIES)
        for day_index, day in enumerate(dates)
    ]
    flagged_df = create_dataframe(
        spark, rows, "country string, date date, is_listed boolean"
    )
    country_days = CountryDays.in_lake(
        lake, flagged_df.filter("is_listed").drop("is_listed")
    )
    assert_same_rows(country_days.flag(flagged_df.drop("is_listed"), "is_listed"), rows)


def test_current_market_stream_writes_one_file_per_day(spark, lake, types, tmp_path):
    for value, keys in ((1.0, KEYS), (2.0, [REVISED_KEY])):
        append_part_file(tmp_path, "price_points", prices(value, *keys))
        append_part_file(
            tmp_path, "generation_points", build_generation_points(value, *keys)
        )
        streams = map(
            Inputs(spark, str(tmp_path)).stream, ("price_points", "generation_points")
        )
        market.current_market(
            *streams, types, lake, str(tmp_path / "checkpoint")
        ).awaitTermination()
    for column in ("price_eur_mwh", "total_generation_mw"):
        assert_one_revision_in_day_partitions(lake.current_market, column)


def test_generation_upsert_writes_one_file_per_day_and_preserves_other_partitions(
    spark, lake, types
):
    upsert.upsert_generation(
        lake,
        create_dataframe(
            spark, build_generation_points(1.0, *KEYS), schemas.GENERATION_POINTS
        ),
        types,
        merge_no=1,
    )
    unaffected_mtimes = get_file_mtimes(
        f"{lake.current_generation.path}/{DAY_PARTITIONS[0]}"
    )
    updates_df = create_dataframe(
        spark, build_generation_points(2.0, REVISED_KEY), schemas.GENERATION_POINTS
    )
    with stopped_at("replace", lake.current_generation):
        upsert.upsert_generation(lake, updates_df, types, merge_no=2)
    upsert.upsert_generation(lake, updates_df, types, merge_no=2)
    assert_one_revision_in_day_partitions(lake.current_generation, "quantity_mw")
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items()
        <= get_file_mtimes(lake.current_generation.path).items()
    )


def test_drift_for_single_feed_is_written_in_parallel(spark, lake):
    rows = [
        ("prices", "NL", noon(DAYS[0]), None, "only_stored", float(i), True, False)
        for i in range(30)
    ]
    lake.drift.overwrite(
        create_dataframe(spark, rows, schemas.DRIFT).repartitionByRange(
            3, "point_value"
        )
    )
    assert get_file_partitions(lake.drift) == ["kind=prices"] * 3
    assert_same_rows(lake.drift.read(), rows)


def test_drift_audit_counts_each_key_once_regardless_of_values(spark, lake):
    values = {"BE": [None, None], "FR": [0.0, -0.0], "NL": [None, 1.0, 2.0, 2.0]}
    rows = [
        row
        for country in values
        for value in values[country]
        for row in prices(value, (country, DAYS[0]))
    ]
    stored_df = silver.union_feeds(
        create_dataframe(spark, rows, schemas.PRICE_POINTS),
        create_dataframe(spark, [], schemas.GENERATION_POINTS),
    )
    counts_df = drift.audit_drift(
        lake, create_dataframe(spark, [], schemas.BRONZE_FILES), stored_df
    )
    assert_same_rows(
        counts_df, [("prices", country, DAYS[0], 0, 0, 1, 0) for country in COUNTRIES]
    )


def test_gold_refresh_does_not_split_files_by_country(spark, lake, types):
    for quantity, keys in ((1.0, KEYS), (2.0, [REVISED_KEY])):
        prices_df = create_dataframe(spark, prices(1.0, *keys), schemas.PRICE_POINTS)
        generation_df = create_dataframe(
            spark, build_generation_points(quantity, *keys), schemas.GENERATION_POINTS
        )
        gold.add_points(lake, silver.union_feeds(prices_df, generation_df), types)
    expected_totals = [
        (country, noon(day), 3.0 if (country, day) == REVISED_KEY else 1.0)
        for country, day in KEYS
    ]
    assert_same_rows(
        lake.hourly_market.read().select(
            "country", "datetime_utc", "total_generation_mw"
        ),
        expected_totals,
    )
    assert_same_rows(lake.daily_summary.read().select("country", "date"), KEYS)
    assert get_file_partitions(lake.hourly_market) == DAY_PARTITIONS
    assert get_file_partitions(lake.daily_summary) == ["utc_month=202401"]


def test_changed_file_does_not_reprocess_other_countries(
    spark, lake, types, monkeypatch
):
    original_silver_prices = silver.silver_prices
    processed_countries = []

    def silver_prices_spy(points_df):
        processed_countries.extend(
            row.country for row in points_df.select("country").collect()
        )
        return original_silver_prices(points_df)

    monkeypatch.setattr(silver, "silver_prices", silver_prices_spy)
    for version, keys in ((1, KEYS), (2, [REVISED_KEY])):
        rows = [
            (
                version,
                "prices",
                country,
                day,
                LANDED_AT,
                "ok",
                None,
                build_price_file(day, version),
            )
            for country, day in keys
        ]
        bronze.land(lake, create_dataframe(spark, rows, schemas.FEED_RESPONSES))
        file_load.load_changed_files(lake, types)
    assert processed_countries == []
    assert_same_rows(
        lake.prices.read().select("price_eur_mwh"), [(1.0,)] * 5 + [(2.0,)]
    )
    assert_one_revision_in_day_partitions(lake.hourly_market, "price_eur_mwh")


def test_backfill_writes_one_file_per_day_and_preserves_other_countries_on_retry(
    spark, lake
):
    table = lake.points("prices")
    files_df = create_dataframe(
        spark, build_price_files(2, REVISED_KEY), schemas.BRONZE_FILES
    )
    table.overwrite(create_dataframe(spark, prices(1.0, *KEYS), schemas.PRICE_POINTS))
    with stopped_at("replace", table):
        backfill.backfill(lake, files_df, "prices", *DAYS)
    backfill.backfill(lake, files_df, "prices", *DAYS)
    assert_one_revision_in_day_partitions(table, "price_eur_mwh")


def test_gold_streams_do_not_split_files_by_country(spark, lake, types, tmp_path):
    append_part_file(tmp_path, "bronze_files", build_price_files(1, *KEYS))
    append_part_file(tmp_path, "price_points", prices(1.0, *KEYS))
    read_stream = Inputs(spark, str(tmp_path)).stream
    ingestion.files_to_gold(
        read_stream("bronze_files"), types, lake, str(tmp_path / "files")
    ).awaitTermination()
    market.sliding_prices(
        read_stream("price_points"), lake, str(tmp_path / "windows")
    ).awaitTermination()
    assert_same_rows(lake.daily_summary.read().select("country", "date"), KEYS)
    assert get_file_partitions(lake.hourly_market) == DAY_PARTITIONS
    assert (
        get_file_partitions(lake.daily_summary)
        == get_file_partitions(lake.price_windows)
        == ["utc_month=202401"]
    )


@pytest.fixture
def on_one_core(spark, tmp_path, monkeypatch):
    """Yield a function that runs a query on 24 MB of duplicate points with single-core input splits.

    The function returns the query result and the maximum input partition count of the given step.
    """
    data_dir = write_inputs(tmp_path / "inputs")
    duplicates = create_arrow_table(
        build_generation_points(1.0, REVISED_KEY), schemas.GENERATION_POINTS
    ).take(np.zeros(N_COPIES, int))
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "row_group_size": 50_000,
    }
    pq.write_table(duplicates, f"{data_dir}/generation_points.parquet", **write_options)

    def run_query(query_name: str, module, step_name: str) -> tuple[DataFrame, int]:
        original_step = getattr(module, step_name)
        partition_counts = []

        def step_spy(*args):
            partition_counts.append(
                next(
                    arg for arg in args if isinstance(arg, DataFrame)
                ).rdd.getNumPartitions()
            )
            return original_step(*args)

        monkeypatch.setattr(module, step_name, step_spy)
        return all_queries()[query_name](spark, data_dir), max(partition_counts)

    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield run_query
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_latest_generation_uses_bounded_input_splits(on_one_core):
    curves_df, n_tasks = on_one_core(
        "approx_generation_duration", versions, "latest_generation"
    )
    assert n_tasks == 3
    assert_same_rows(
        curves_df, [("NL", "B16", time_pct, 1, 1.0) for time_pct in range(10, 100, 10)]
    )


def test_duplicate_count_uses_bounded_input_splits(on_one_core):
    audit_df, n_tasks = on_one_core("silver_quality_audit", quality, "audit_feed")
    assert n_tasks == 3
    assert_same_rows(
        audit_df, [("prices", 0, 0, 0), ("generation", N_COPIES, 0, N_COPIES - 1)]
    )


def test_stream_deduplication_uses_bounded_input_splits(on_one_core):
    stored_df, n_tasks = on_one_core(
        "stream_silver_dedup", ingestion, "append_generation"
    )
    assert n_tasks == 3
    assert_same_rows(
        stored_df.select(silver.GENERATION_ROW), [("NL", noon(DAYS[1]), "B16", 1.0)]
    )


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return a session with two shuffle partitions and a target of 100 rows per partition."""
    monkeypatch.setitem(vars(session), "ROWS_PER_SHUFFLE_PARTITION", 100)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        isolated_session.conf.set(f"spark.sql.adaptive.{setting}", "1")
    return isolated_session


def build_distinct_generation_points(n_points: int) -> list[tuple]:
    return [
        point
        for i in range(n_points)
        for point in build_generation_points(float(i), REVISED_KEY)
    ]


def get_generation_shuffle_partition_counts(df: DataFrame, capsys) -> set[int]:
    df.explain()
    return set(
        map(
            int,
            re.findall(
                r"hashpartitioning\(.*psr_type.*, (\d+)\), ENSURE",
                capsys.readouterr().out,
            ),
        )
    )


@pytest.mark.parametrize(("n_points", "n_tasks"), [(10, 2), (500, 10), (1500, 30)])
def test_audit_shuffle_partitions_scale_with_row_count(
    narrow_session, tmp_path, capsys, n_points, n_tasks
):
    data_dir = write_inputs(
        tmp_path, generation_points=build_distinct_generation_points(n_points) * 2
    )
    audit_df = all_queries()["silver_quality_audit"](narrow_session, data_dir)
    assert_same_rows(
        audit_df, [("prices", 0, 0, 0), ("generation", 2 * n_points, 0, n_points)]
    )
    assert get_generation_shuffle_partition_counts(audit_df, capsys) == {n_tasks}


def test_deduplication_shuffle_partitions_scale_with_new_and_stored_rows(
    narrow_session, tmp_path, monkeypatch, capsys
):
    lake = Lake.under(narrow_session, str(tmp_path / "lake"))
    partition_counts = []

    def unseen_spy(*args):
        new_df = unseen(*args)
        partition_counts.append(get_generation_shuffle_partition_counts(new_df, capsys))
        return new_df

    monkeypatch.setattr("powermarket.plans.silver.unseen", unseen_spy)
    points = build_distinct_generation_points(1001)
    types = standard_production_types(narrow_session)
    for batch in (points[:-1], points[-2:]):
        append_part_file(tmp_path, "generation_points", batch)
        stream_df = Inputs(narrow_session, str(tmp_path)).stream("generation_points")
        ingestion.generation_to_silver(
            stream_df, types, lake, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert partition_counts == [{10}, {11}]
    assert_same_rows(
        lake.generation.read().select(silver.GENERATION_ROW),
        [point[:4] for point in points],
    )
