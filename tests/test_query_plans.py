"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from powermarket import schemas
from powermarket.functions import frames
from powermarket.operators.dashboard import compute_market_totals
from powermarket.queries import (
    bronze,
    dashboard,
    documents,
    gold,
    incremental,
    prices,
    quality,
    renewables,
)
from powermarket.queries.derived import Derived
from powermarket.queries.registry import all_queries
from tests.support.tables import at, create_dataframe, write_inputs

ANALYTICAL_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__
    in {module.__name__ for module in (dashboard, prices, quality, renewables)}
    or query
    in (bronze.refetch_plan, bronze.feed_coverage, incremental.price_revision_history)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def with_skew_at_small_sizes(spark):
    conf_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for key in conf_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "16k")
    yield
    for key in conf_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def find_operators(plan: str, name_pattern: str) -> list[str]:
    """Return the detail section of each matching operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?\n\n", plan + "\n\n", re.MULTILINE | re.DOTALL
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", ANALYTICAL_QUERIES)
def test_no_cross_join_forced_broadcast_global_window_or_row_wise_udf(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(ANALYTICAL_QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert not (find_operators(plan, "Window") and "SinglePartition" in plan)


def paths_to_first_shuffle(plan: str) -> list[list[str]]:
    """Return the operators between each points table scan and its first shuffle in a plan tree."""
    paths, ancestors = [], {}
    for indent, operator in re.findall(r"^([ :]*)[+:]- (.*)", plan, re.MULTILINE):
        ancestors = {
            depth: ancestor
            for depth, ancestor in ancestors.items()
            if depth < len(indent)
        }
        if re.search(r"^FileScan .*datetime_utc", operator):
            path_to_root = [
                ancestor.split()[0] for ancestor in reversed(ancestors.values())
            ]
            paths += (
                [path_to_root[: path_to_root.index("Exchange")]]
                if "Exchange" in path_to_root
                else []
            )
        ancestors[len(indent)] = operator
    return paths


def test_points_are_partially_aggregated_before_shuffle(spark, sample_dir, plan_of):
    """Map-side aggregation prevents a hot key with many duplicates or revisions from overloading one task."""
    paths = {
        name: paths_to_first_shuffle(plan_of(query(spark, sample_dir), "simple"))
        for name, query in ANALYTICAL_QUERIES.items()
    }
    assert len(paths["market_hourly_resampled"]) == 2
    assert [
        name
        for name in paths
        for path in paths[name]
        if "Aggregate" not in " ".join(path)
    ] == []


@pytest.mark.parametrize(
    "query", [prices.price_profile_by_day_type, incremental.price_revision_history]
)
def test_self_join_reuses_single_scan(spark, sample_dir, plan_of, query):
    result = query(spark, sample_dir)
    result.toArrow()
    final_plan = plan_of(result, "simple").partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.usefixtures("with_skew_at_small_sizes")
def test_hourly_market_uses_skew_join_for_hot_key(spark, tmp_path, plan_of):
    timestamp = at("2024-01-06T00:00")
    revisions = [("NL", timestamp, cents / 100, None, None) for cents in range(100_000)]
    generation = [("NL", timestamp, "B16", 5.0, None, None)]
    market = gold.stg_hourly_market(
        spark,
        write_inputs(tmp_path, price_points=revisions, generation_points=generation),
    )
    assert market.toArrow()["total_generation_mw"].to_pylist() == [5.0] * len(revisions)
    assert "SortMergeJoin(skew=true)" in plan_of(market, "simple")


def test_volatility_does_not_rescan_generation(spark, sample_dir, plan_of):
    tables = Derived(spark, sample_dir)
    for kpis_df in (
        dashboard.dashboard_kpis(spark, sample_dir),
        compute_market_totals(tables.hourly_market, tables.staged_daily),
    ):
        assert plan_of(kpis_df).count("generation_points") == 1


def test_request_kpis_join_on_date_ranges_not_timestamps(spark, sample_dir, plan_of):
    joins = find_operators(
        plan_of(dashboard.dashboard_request_kpis(spark, sample_dir)), r"\w+Join"
    )
    assert len(joins) == 2 and not any("instant" in join for join in joins)


def test_as_of_query_builds_history_only_for_revised_prices(spark, sample_dir, plan_of):
    plan = plan_of(incremental.prices_known_at(spark, sample_dir), "simple")
    assert plan.count("LeftSemi") == plan.count("price_points") > 0


def test_price_history_is_never_broadcast(spark, sample_dir, plan_of):
    result = renewables.capture_price_by_type(spark, sample_dir)
    result.toArrow()
    assert "Broadcast" not in plan_of(result)


def test_resampling_shuffles_each_feed_only_twice(spark, sample_dir, plan_of):
    assert (
        len(
            find_operators(
                plan_of(renewables.market_hourly_resampled(spark, sample_dir)),
                "Exchange",
            )
        )
        == 4
    )


def test_files_are_scanned_and_parsed_once_without_shuffling_points(
    spark, sample_dir, plan_of
):
    plan = plan_of(documents.parse_prices(spark, sample_dir))
    (scan,) = find_operators(plan, "Scan parquet")
    (shuffle,) = find_operators(plan, "Exchange")
    assert "StringStartsWith(path,entsoe/prices/)" in scan
    assert "hashpartitioning(path" in shuffle
    assert (
        sum("from_xml(" in operator for operator in find_operators(plan, r"\w+")) == 1
    )


def test_parsing_plan_has_one_python_operator_and_is_independent_of_split_count(
    spark, sample_dir, plan_of
):
    def get_operator_names() -> list[str]:
        return re.findall(
            r"^\(\d+\) (\w+)",
            plan_of(documents.parse_errors(spark, sample_dir)),
            re.MULTILINE,
        )

    baseline_operators = get_operator_names()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert get_operator_names() == baseline_operators
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        operator
        for operator in baseline_operators
        if re.search("Arrow|Python", operator)
    ] == ["MapInArrow"]


@pytest.mark.parametrize("query", [bronze.feed_coverage, bronze.refetch_plan])
def test_monitoring_prunes_payload_columns(spark, sample_dir, plan_of, query):
    assert not re.search("content|body_", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize("query", [gold.dim_country, gold.dim_date])
def test_dimensions_do_not_scan_generation(spark, sample_dir, plan_of, query):
    assert "generation_points" not in plan_of(query(spark, sample_dir))


def test_dashboard_cutoff_is_pushed_down_to_all_point_scans(spark, sample_dir, plan_of):
    scans = find_operators(
        plan_of(dashboard.dashboard_kpis(spark, sample_dir)), "Scan parquet"
    )
    point_scans = [scan for scan in scans if "_points.parquet" in scan]
    assert point_scans and all(
        "GreaterThanOrEqual(datetime_utc" in scan for scan in point_scans
    )


def test_country_filter_prunes_partitions(spark, lake, plan_of):
    lake.prices.overwrite(
        create_dataframe(spark, [("NL", at("2024-01-06T00:00"), 1.0)], schemas.PRICES)
    )
    assert re.search(
        r"PartitionFilters: .*BE", plan_of(lake.prices.read().filter("country = 'BE'"))
    )


def test_broadcast_if_small_respects_size_threshold(spark, monkeypatch, plan_of):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS wide")
    for threshold, expected_join in (
        (20_000, "BroadcastHashJoin"),
        (5000, "SortMergeJoin"),
    ):
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", threshold)
        assert expected_join in plan_of(
            spark.range(100).join(frames.broadcast_if_small(lookup_df), "id")
        )


def test_date_dimension_scans_prices_once_and_skips_generation(
    spark, sample_dir, plan_of
):
    assert plan_of(gold.dim_date(spark, sample_dir), "simple").count("FileScan") == 1
