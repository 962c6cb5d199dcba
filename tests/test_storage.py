"""Tests for table storage, scratch space and the bronze directory."""

import shutil
import struct
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from powermarket import schemas
from powermarket.plans import silver
from powermarket.plans.country_days import CountryDays
from powermarket.sources import scratch
from powermarket.sources.lake import Lake
from powermarket.sources.warehouse import Warehouse
from tests.support import documents as d
from tests.support.compare import assert_same_rows
from tests.support.faults import corrupt_file, stopped_at, get_file_mtimes
from tests.support.tables import at, create_dataframe

ROWS = [
    ("NL", at("2024-01-31T23:45"), 1.0),
    ("NL", at("2024-02-01T00:00"), 2.0),
    ("NL", None, 3.0),
    ("01", at("2024-01-01T00:00"), None),
    ("", at("2024-01-01T00:00"), 5.0),
    ("a/b='%", at("2024-01-01T00:00"), 6.0),
]
JANUARY, FEBRUARY = ROWS[:2]


@pytest.fixture
def table(spark, lake):
    assert lake.prices.overwrite(create_dataframe(spark, ROWS, schemas.PRICES)) == len(
        ROWS
    )
    return lake.prices


def get_partitions_for_rows(table, *rows: tuple):
    return table.partitions_of(create_dataframe(table.spark, rows, schemas.PRICES))


def priced_at_nine(rows):
    return rows.withColumn("price_eur_mwh", lit(9.0))


@pytest.mark.parametrize(
    ("options", "level", "folder"),
    [
        ({"period": "year"}, "country", "utc_year=2024/country=NL"),
        (
            {"period": "day", "file_format": "orc"},
            "country",
            "utc_day=20240131/country=NL",
        ),
        ({"period": "day"}, None, "utc_day=20240131"),
    ],
)
def test_round_trip_preserves_rows_in_each_layout(
    spark, tmp_path, options, level, folder
):
    table = replace(
        Lake.under(spark, str(tmp_path / "odd [name]"), **options).prices,
        partition_by=level,
    )
    table.overwrite(create_dataframe(spark, ROWS, schemas.PRICES))
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.read(table.partitions_of(table.read())), ROWS)
    assert any((Path(table.path) / folder).glob("part-*"))


def test_append_writes_one_file_per_day_and_supports_reads_by_country(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    rows = [
        (country, at(f"2024-01-0{day}T12:00"), 1.0)
        for day in (5, 6)
        for country in ("NL", "BE", "FR")
    ]
    lake.prices.append(create_dataframe(spark, rows, schemas.PRICES))
    jan_5_file, jan_6_file = sorted(get_file_mtimes(lake.prices.path))
    assert pq.ParquetFile(jan_5_file).read()["country"].to_pylist() == [
        "BE",
        "FR",
        "NL",
    ]

    corrupt_file(jan_6_file)
    country_days = CountryDays.in_lake(
        lake,
        create_dataframe(
            spark, [("NL", date(2024, 1, 5))], "country string, date date"
        ),
    )
    assert_same_rows(country_days.read(lake.prices), rows[:1])
    country_days.rewrite(lake.prices, priced_at_nine)
    assert_same_rows(
        lake.prices.read(country_days.partitions), [(*rows[0][:2], 9.0), *rows[1:3]]
    )


def test_read_detects_single_bit_corruption(spark, lake):
    lake.prices.overwrite(
        create_dataframe(
            spark, [("NL", at("2024-01-05T12:00"), 123.456)], schemas.PRICES
        )
    )
    (file,) = get_file_mtimes(lake.prices.path)
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping one bit of the stored price.
    content[content.index(struct.pack("<d", 123.456))] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.prices.read().collect()


@pytest.mark.parametrize("options", [{"period": "week"}, {"file_format": "csv"}])
def test_lake_rejects_unsupported_layout(spark, tmp_path, options):
    with pytest.raises(ValueError, match="must be one of"):
        Lake.under(spark, str(tmp_path), **options)


def test_empty_table_preserves_schema(lake, table):
    assert table.overwrite(lake.hourly_market.read()) == 0
    for empty_table in (table, lake.generation):
        assert (
            empty_table.read().schema == empty_table.schema
            and empty_table.read().isEmpty()
        )


@pytest.mark.parametrize("wanted", [None, JANUARY])
def test_read_rejects_mismatched_partition_period(table, wanted):
    yearly_table = replace(table, period="year")
    with pytest.raises(ValueError, match="utc_month"):
        yearly_table.read(wanted and get_partitions_for_rows(yearly_table, wanted))


@pytest.mark.parametrize("row", ROWS, ids=repr)
def test_read_opens_only_requested_partitions(table, row):
    missing_rows = ("NL", at("1999-01-01T00:00"), None), (
        "ZZ",
        at("2024-01-01T00:00"),
        None,
    )
    for file in get_file_mtimes(table.path):
        if pq.ParquetFile(file).read().to_pylist() != [
            {"datetime_utc": row[1], "price_eur_mwh": row[2]}
        ]:
            corrupt_file(file)
    assert_same_rows(
        table.read(get_partitions_for_rows(table, row, *missing_rows)), [row]
    )


def test_rewrite_does_not_modify_other_partitions(table):
    mtimes_before = get_file_mtimes(table.path)
    table.rewrite(get_partitions_for_rows(table, FEBRUARY), priced_at_nine)
    assert_same_rows(table.read(), [ROWS[0], (*ROWS[1][:2], 9.0), *ROWS[2:]])
    changed_files = mtimes_before.items() ^ get_file_mtimes(table.path).items()
    assert {file.parent.relative_to(table.path) for file, _ in changed_files} == {
        Path("utc_month=202402/country=NL")
    }


def test_compaction_rewrites_only_partitions_with_many_small_files(spark, lake, table):
    for _ in range(2):
        table.append(create_dataframe(spark, [JANUARY], schemas.PRICES))
    mtimes_before = get_file_mtimes(table.path)
    silver.compact(lake, max_small_files=2)
    mtimes_after = get_file_mtimes(table.path)
    assert (
        len(mtimes_before),
        len(mtimes_after),
        len(mtimes_before.items() & mtimes_after.items()),
    ) == (8, 6, 5)
    assert_same_rows(table.read(), [*ROWS, JANUARY, JANUARY])


def test_rewrite_can_empty_partitions(spark, table):
    table.rewrite_around(
        create_dataframe(spark, ROWS[1:], schemas.PRICES),
        lambda rows: rows.filter("price_eur_mwh = 2"),
    )
    assert_same_rows(table.read(), ROWS[:2])


def test_rewrite_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="did not read"):
        table.rewrite(
            get_partitions_for_rows(table, ROWS[3]),
            lambda rows: rows.withColumn("country", lit("NL")),
        )
    table.recover()
    assert_same_rows(table.read(), ROWS)


def test_rewrite_interrupted_during_swap_is_recovered_exactly_once(table):
    with stopped_at("replace", table):
        table.rewrite(get_partitions_for_rows(table, JANUARY, FEBRUARY), priced_at_nine)
    assert table.read().count() == len(ROWS) - 2

    table.rewrite(
        get_partitions_for_rows(table, FEBRUARY),
        lambda rows: rows.withColumn("price_eur_mwh", lit(7.0)),
    )
    table.recover()
    assert_same_rows(
        table.read(), [(*ROWS[0][:2], 9.0), (*ROWS[1][:2], 7.0), *ROWS[2:]]
    )


def test_append_ignores_task_output_from_uncommitted_job(spark, table):
    # Spark's default committer stages a completed task's files here until the job commits.
    task_output_dir = (
        Path(table.path) / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    for file in get_file_mtimes(table.path):
        partition_dir = task_output_dir / file.parent.relative_to(table.path)
        partition_dir.mkdir(parents=True)
        shutil.copy(file, partition_dir / "part-left-over.parquet")

    new_row = ("BE", at("2024-01-01T00:00"), 7.0)
    table.append(create_dataframe(spark, [new_row], schemas.PRICES))
    assert_same_rows(table.read(), [*ROWS, new_row])


def test_temporary_scratch_uses_shared_dir_and_removes_only_own_files(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    app_scratch_df = scratch.create_application_scratch(spark).keep(spark.range(3))
    with scratch.temporary_scratch(spark) as temp_scratch:
        assert Path(temp_scratch.folder).parent == shared_dir
        assert temp_scratch.keep(spark.range(5)).count() == 5
    assert not Path(temp_scratch.folder).exists()
    assert app_scratch_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_warehouse_reads_tables_from_another_session(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "first_session").store("numbers", spark.range(4))
    assert (
        Warehouse(spark, str(tmp_path), "second_session").table("numbers").count() == 4
    )


def test_warehouse_defines_views_over_tables_from_another_session(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "loading_session").store("numbers", spark.range(2))
    warehouse = Warehouse(spark, str(tmp_path), "modelling_session")
    warehouse.define_view("doubled", "numbers", ["id * 2 AS id"])
    assert_same_rows(warehouse.table("doubled"), [(0,), (2,)])


def test_warehouse_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="plain"):
        Warehouse(spark, str(tmp_path), "a; DROP DATABASE b")
