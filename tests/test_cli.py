"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from powermarket import schemas
from powermarket.cli import main
from powermarket.queries.derived import Derived
from powermarket.queries.registry import all_queries
from powermarket.sources.lake import Lake
from powermarket.sources.warehouse import Warehouse
from tests.support import golden
from tests.support.compare import assert_same_rows
from tests.support.documents import build_feed_path
from tests.support.tables import create_dataframe


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    return [
        "--lake",
        str(tmp_path / "lake"),
        "--bronze-folder",
        golden.write_folder(tmp_path / "raw"),
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_dashboard_shows_refreshed_data(folders, tmp_path, capsys):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "command_line",
    ]
    assert main(["refresh", *folders, *warehouse_args]) == 0
    assert json.loads(capsys.readouterr().out)["gold_rows"] == {
        "hourly_market": 10,
        "daily_summary": 6,
    }

    assert (
        main(
            [
                "dashboard",
                *warehouse_args,
                "--countries",
                "BE",
                "--now",
                "2024-01-08T00:00",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "Volatility" in output and "14.14" in output and "36.06" not in output


def test_dashboard_does_not_truncate_long_daily_table(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), "long_table")
    days = [date(2024, 1, day) for day in range(1, 31)]
    rows = [(f"C{i}", day, *[1.0] * 5) for i in range(5) for day in days]
    warehouse.store(
        "fct_daily_summary", create_dataframe(spark, rows, schemas.FCT_DAILY_SUMMARY)
    )
    view_args = ["--panels", "daily", "--days", "30", "--now", "2024-01-30T12:00"]
    assert (
        main(
            [
                "dashboard",
                "--warehouse",
                str(tmp_path),
                "--database",
                "long_table",
                *view_args,
            ]
        )
        == 0
    )
    _, *lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(rows) and lines[-1] == "C4,2024-01-30,1.0,1.0,1.0,1.0,1.0"


def test_stage_commands_build_and_validate_marts_end_to_end(spark, tmp_path, capsys):
    data_args = ["--data", str(tmp_path / "data")]
    lake_args = ["--lake", str(tmp_path / "lake")]
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "stage_by_stage",
    ]
    fetch_args = [
        "--first-day",
        "2024-01-05",
        "--last-day",
        "2024-01-07",
        "--countries",
        "NL",
        "BE",
        "CH",
        "DE",
    ]
    stages = [
        ["fetch", *data_args, "--client", "tests.support.golden:client", *fetch_args],
        ["land", *data_args, *lake_args],
        ["silver", *lake_args],
        ["gold", *lake_args],
        ["export", *lake_args, *warehouse_args],
        ["marts", *warehouse_args],
        ["test", *warehouse_args],
        ["raw-files", *lake_args, "--output", str(tmp_path / "copy")],
    ]
    assert [main(stage) for stage in stages] == [0] * len(stages)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "stage_by_stage")
    assert_same_rows(warehouse.table("fct_daily_summary"), golden.DAILY_SUMMARY)
    archive_path = build_feed_path("prices", "2024-01-06", "BE.zip")
    assert (tmp_path / "copy" / archive_path).read_bytes() == golden.FILES[archive_path]

    warehouse.store(
        "dim_country",
        create_dataframe(
            spark, [("NL", "Netherlands")], "country string, country_name string"
        ),
    )
    capsys.readouterr()
    assert main(["test", *warehouse_args]) == 1
    assert (
        json.loads(capsys.readouterr().out)["fct_daily_summary.country.relationships"]
        == 4
    )


def test_merge_keeps_latest_values(spark, sample_dir, tmp_path):
    assert (
        main(["merge", "--lake", str(tmp_path), "--data", sample_dir, "--number", "1"])
        == 0
    )
    latest_df = Derived(spark, sample_dir).latest_prices
    assert_same_rows(
        Lake.under(spark, str(tmp_path))
        .current_prices.read()
        .select(latest_df.columns),
        latest_df,
    )


def test_table_stream_requires_data_option(folders):
    with pytest.raises(SystemExit, match="needs --data"):
        main(["stream", "feed-status", *folders])


@pytest.mark.parametrize("command", [["load"], ["stream", "files-to-gold"]])
def test_incremental_commands_build_gold(spark, folders, tmp_path, command):
    assert main([*command, *folders]) == 0
    assert_same_rows(
        Lake.under(spark, str(tmp_path / "lake")).daily_summary.read(),
        golden.DAILY_SUMMARY,
    )


def test_backfill_writes_points_in_date_range(spark, folders, tmp_path):
    assert (
        main(
            [
                "backfill",
                "generation",
                *folders,
                "--first-day",
                "2024-01-07",
                "--last-day",
                "2024-01-31",
            ]
        )
        == 0
    )
    points_df = Lake.under(spark, str(tmp_path / "lake")).points("generation").read()
    assert_same_rows(
        points_df.select("country", "psr_type", "quantity_mw"),
        [("CH", "B12", 0.0), ("CH", "B14", 200.0)],
    )


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "dim_country",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert ("NL", "Netherlands") in spark.read.parquet(str(tmp_path / "out")).collect()
