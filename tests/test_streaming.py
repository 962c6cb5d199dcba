"""Verify that streaming output matches batch output despite out-of-order data, duplicates and a mid-run failure."""

import os
import random

import pytest

from powermarket.operators import gold, parsing, silver
from powermarket.queries import streams_sql
from powermarket.sources.inputs import Inputs
from powermarket.streaming import ingestion, market
from tests.support import awkward
from tests.support.compare import assert_same_rows, assert_same_table, run_sql
from tests.support.faults import stopped_at, get_file_mtimes
from tests.support.tables import append_part_file, at


@pytest.fixture
def arriving(spark, tmp_path) -> Inputs:
    return Inputs(spark, str(tmp_path / "arriving"))


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def types(spark, awkward_dir):
    return Inputs(spark, awkward_dir).production_types


@pytest.fixture
def replay(tmp_path):
    """Replay the edge-case tables in three batches, injecting a failure during the second."""

    def replay_batches(table_names, start_stream, injected_failure):
        rows = {
            name: random.Random(1).sample(all_rows, len(all_rows))
            for name, all_rows in awkward.generate_tables().items()
        }

        def write_batch(batch_index):
            for name in table_names:
                append_part_file(
                    tmp_path / "arriving",
                    name,
                    rows[name][batch_index::3] + rows[name][:10],
                )

        write_batch(0)
        start_stream().awaitTermination()
        write_batch(1)
        with injected_failure:
            start_stream().awaitTermination()
        write_batch(2)
        start_stream().awaitTermination()

    return replay_batches


def test_files_to_gold(spark, awkward_dir, arriving, types, lake, checkpoint, replay):
    def start_stream():
        return ingestion.files_to_gold(
            arriving.stream("bronze_files"), types, lake, checkpoint
        )

    replay(["bronze_files"], start_stream, stopped_at("replace", lake.daily_summary))

    parsed = parsing.parse_files(Inputs(spark, awkward_dir).bronze_files)
    prices = silver.silver_prices(silver.price_points(parsing.points(parsed)))
    generation = silver.build_silver_generation(
        silver.generation_points(parsing.points(parsed)), types
    )
    assert_same_rows(lake.parse_errors.read(), parsing.get_parse_errors(parsed, "dt"))
    assert_same_rows(lake.prices.read(), prices)
    assert_same_rows(lake.generation.read(), generation)
    assert_same_rows(
        lake.hourly_market.read(),
        gold.hourly_market(lake.prices.read(), lake.generation.read()),
    )
    assert_same_rows(
        lake.daily_summary.read(), gold.daily_summary(lake.hourly_market.read())
    )


def test_ingests_late_file_with_old_mtime(arriving, types, lake, checkpoint, tmp_path):
    def write_and_ingest(quantity: float, mtime: float) -> None:
        append_part_file(
            tmp_path / "arriving",
            "generation_points",
            [("NL", None, "B16", quantity, None, None)],
        )
        os.utime(max(get_file_mtimes(tmp_path / "arriving")), (mtime, mtime))
        ingestion.generation_to_silver(
            arriving.stream("generation_points"), types, lake, checkpoint
        ).awaitTermination()

    write_and_ingest(1.0, at("2024-01-01T00:00").timestamp())
    write_and_ingest(2.0, at("2014-01-01T00:00").timestamp())
    assert_same_rows(lake.generation.read().select("quantity_mw"), [(1.0,), (2.0,)])


def test_feed_status(awkward_dir, arriving, lake, checkpoint, replay):
    def start_stream():
        return ingestion.feed_status(
            arriving.stream("feed_responses"), lake, checkpoint
        )

    replay(["feed_responses"], start_stream, stopped_at("replace", lake.feed_status))
    assert_same_table(
        lake.feed_status.read(), run_sql(awkward_dir, streams_sql.STREAM_FEED_STATUS)
    )


def test_generation_to_silver(awkward_dir, arriving, types, lake, checkpoint, replay):
    def start_stream(checkpoint_dir=checkpoint):
        return ingestion.generation_to_silver(
            arriving.stream("generation_points"), types, lake, checkpoint_dir
        )

    replay(["generation_points"], start_stream, stopped_at("append", lake.generation))
    start_stream(f"{checkpoint}-lost").awaitTermination()
    assert_same_table(
        lake.generation.read(), run_sql(awkward_dir, streams_sql.STREAM_SILVER_DEDUP)
    )


def test_current_market(awkward_dir, arriving, types, lake, checkpoint, replay):
    feeds = ["price_points", "generation_points"]

    def start_stream():
        return market.current_market(
            *map(arriving.stream, feeds), types, lake, checkpoint
        )

    replay(feeds, start_stream, stopped_at("replace", lake.current_generation))
    assert_same_table(
        lake.current_market.read(),
        run_sql(awkward_dir, streams_sql.STREAM_CURRENT_MARKET),
    )


def test_sliding_prices(awkward_dir, arriving, lake, checkpoint, replay):
    def start_stream():
        return market.sliding_prices(arriving.stream("price_points"), lake, checkpoint)

    replay(["price_points"], start_stream, stopped_at("replace", lake.price_windows))
    assert_same_table(
        lake.price_windows.read(),
        run_sql(awkward_dir, streams_sql.STREAM_SLIDING_PRICES),
    )
