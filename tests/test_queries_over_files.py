"""Compare the queries that parse raw files against a brute-force reference parser."""

from collections import Counter, defaultdict
from datetime import date
from hashlib import sha256
from statistics import fmean

import pytest

from powermarket.codes import RESOLUTION_MINUTES
from powermarket.queries import (
    documents,
    gold,
    gold_sql,
    incremental,
    streams,
    streams_sql,
)
from powermarket.queries.derived_sql import with_derived_ctes
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
)
from tests.support.documents import build_feed_path
from tests.support.plain_parser import parse_listing
from tests.support.tables import build_point_tables, read_rows, write_inputs


@pytest.fixture(scope="session")
def files(data_dir):
    return parse_listing(read_rows(data_dir, "bronze_files"))


@pytest.fixture(scope="session")
def parsed_dir(data_dir, files, tmp_path_factory):
    """Return a dataset directory with point tables built from the reference parser's output."""
    return _write_points(tmp_path_factory.mktemp("parsed"), files, data_dir)


def _write_points(output_dir, files, data_dir):
    production_type_rows = [
        tuple(row.values()) for row in read_rows(data_dir, "production_types")
    ]
    return write_inputs(
        output_dir, production_types=production_type_rows, **build_point_tables(files)
    )


def _get_landed_files(data_dir):
    """Yield a file listing row for each successful response with a body, oldest first."""
    responses = sorted(
        read_rows(data_dir, "feed_responses"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    for row in responses:
        body_bytes = row["body_bytes"]
        body_text = row["body_text"]
        if row["outcome"] == "ok" and (body_bytes is not None or body_text is not None):
            ext = "zip" if (body_bytes or b"").startswith(b"PK") else "xml"
            yield {
                "path": build_feed_path(
                    row["kind"], row["dt"], f"{row['country']}.{ext}"
                ),
                "modification_time": row["fetched_at"],
                "content": body_text.encode() if body_bytes is None else body_bytes,
                "fetch_id": row["fetch_id"],
            }


def test_unpack_documents(spark, data_dir, files):
    expected = [
        (
            file.path,
            doc_index,
            name,
            len(body),
            sha256(body).hexdigest(),
            body.decode(errors="ignore").encode() == body,
        )
        for file in files
        for doc_index, (name, body) in enumerate(file.members)
    ]
    assert_same_rows(documents.unpack_documents(spark, data_dir), expected)


def test_parsed_point_lineage(spark, data_dir, files):
    expected = [
        (
            file.path,
            *point.place,
            file.kind,
            file.country,
            point.psr_type,
            point.step_minutes,
            point.instant,
            point.value,
        )
        for file in files
        for point in file.kept
    ]
    assert_same_rows(documents.parsed_point_lineage(spark, data_dir), expected)


def test_parse_prices(spark, data_dir, parsed_dir):
    assert_same_table(
        documents.parse_prices(spark, data_dir),
        run_sql(parsed_dir, "FROM price_points"),
    )


def test_parse_generation(spark, data_dir, parsed_dir):
    expected = run_sql(parsed_dir, "FROM generation_points")
    assert_same_table(documents.parse_generation(spark, data_dir), expected)


def test_known_resolution(spark, data_dir, files):
    days_by_key = defaultdict(list)
    for file in files:
        for resolution in {
            point.place[:3]: point.resolution
            for point in file.points
            if point.resolution
        }.values():
            days_by_key[
                file.kind, file.country, resolution, RESOLUTION_MINUTES.get(resolution)
            ].append(file.day)
    expected = [
        (*key, len(days), min(days), max(days)) for key, days in days_by_key.items()
    ]
    assert_same_rows(documents.known_resolution(spark, data_dir), expected)


def test_typed_series(spark, data_dir, files):
    expected = {
        (file.path, *point.place[:2], file.country, file.day, point.psr_type)
        for file in files
        for point in file.points
        if file.kind == "generation" and point.fate not in ("consumption", "untyped")
    }
    assert_same_rows(documents.typed_series(spark, data_dir), expected)


def test_parse_errors(spark, data_dir, files):
    error_rows = collect_rows(documents.parse_errors(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in error_rows],
        [(f.path, f.kind, *f.error) for f in files if f.error],
    )
    assert all(message for *_, message in error_rows)


def test_parse_error_sample(spark, data_dir, files):
    expected = []
    for kind in ("prices", "generation"):
        corrupt_paths = sorted(
            file.path for file in files if file.error and file.kind == kind
        )
        expected += [
            (kind, rank, path, len(corrupt_paths))
            for rank, path in enumerate(corrupt_paths[:10], start=1)
        ]
    assert_same_rows(
        documents.parse_error_sample(spark, data_dir).drop("message"), expected
    )


def test_parse_skip_audit(spark, data_dir, files):
    n_points, n_files = Counter(), Counter()
    for file in files:
        status_keys = [(file.kind, file.country, point.fate) for point in file.points]
        n_points.update(status_keys)
        n_files.update(set(status_keys))
    expected = [(*key, n_points[key], n_files[key]) for key in n_points]
    assert_same_rows(documents.parse_skip_audit(spark, data_dir), expected)


def test_recovery_returns_only_points_dropped_by_strict_parsing(spark, data_dir, files):
    errors_by_path = {file.path: file.error for file in files if file.error}
    recovered_rows = documents.damaged_document_recovery(spark, data_dir).collect()
    assert bool(recovered_rows) == bool(errors_by_path)
    # At a minimum, recovery must return every timestamped point from the valid documents after a corrupt one.
    docs_after_error = [
        {"path": file.path, "modification_time": file.landed_at, "content": body}
        for file in files
        if file.error
        for _, body in file.members[file.error[0] + 1 :]
    ]
    min_expected_counts = Counter(
        (file.path, point.value)
        for file in parse_listing(docs_after_error)
        for point in file.kept
        if point.instant
    )
    assert min_expected_counts <= Counter(
        (row.path, row.point_value) for row in recovered_rows
    )
    for row in recovered_rows:
        first_error_index, reason = errors_by_path[row.path]
        assert row.doc_index >= first_error_index and row.reason == reason
        assert row.datetime_utc is not None and row.point_value is not None


def test_bronze_to_silver_prices(spark, data_dir, parsed_dir):
    expected = run_sql(
        parsed_dir, with_derived_ctes("SELECT * EXCLUDE (price) FROM prices")
    )
    assert_same_table(documents.bronze_to_silver_prices(spark, data_dir), expected)


def test_bronze_to_silver_generation(spark, data_dir, parsed_dir):
    expected = run_sql(parsed_dir, streams_sql.STREAM_SILVER_DEDUP)
    assert_same_table(documents.bronze_to_silver_generation(spark, data_dir), expected)


def test_stream_bronze_to_gold(spark, data_dir, parsed_dir):
    expected = run_sql(parsed_dir, gold_sql.GOLD_DAILY_SUMMARY)
    assert_same_table(streams.stream_bronze_to_gold(spark, data_dir), expected)


def test_layer_row_counts(spark, data_dir, parsed_dir):
    table_names = (
        "price_points",
        "generation_points",
        "prices",
        "generation",
        "market",
        "daily",
    )
    row_counts = {
        name: run_sql(parsed_dir, with_derived_ctes(f"FROM {name}")).num_rows
        for name in table_names
    }
    expected = [
        ("prices", row_counts["price_points"], row_counts["prices"], None),
        ("generation", row_counts["generation_points"], row_counts["generation"], None),
        ("hourly_market", row_counts["prices"], row_counts["market"], True),
        ("daily_summary", row_counts["market"], row_counts["daily"], None),
        ("fct_hourly_market", row_counts["market"], row_counts["market"], True),
        ("fct_daily_summary", row_counts["daily"], row_counts["daily"], True),
    ]
    assert_same_rows(gold.layer_row_counts(spark, data_dir), expected)


def test_full_refresh(spark, data_dir, tmp_path):
    latest_by_path = {
        row["path"]: row
        for row in [*read_rows(data_dir, "bronze_files"), *_get_landed_files(data_dir)]
    }
    landed_dir = _write_points(
        tmp_path, parse_listing(list(latest_by_path.values())), data_dir
    )
    assert_same_table(
        gold.full_refresh(spark, data_dir),
        run_sql(landed_dir, with_derived_ctes("FROM daily")),
    )


def test_silver_upsert_prices(spark, data_dir, parsed_dir):
    latest_prices_sql = with_derived_ctes(
        "SELECT country, datetime_utc, landed_at, point_value FROM latest WHERE kind = 'prices'"
    )
    existing, incoming = (
        {
            row[:2]: row[2:]
            for row in collect_rows(run_sql(input_dir, latest_prices_sql))
        }
        for input_dir in (data_dir, parsed_dir)
    )
    expected = []
    for key in existing | incoming:
        landed_at, price = latest = max(
            records[key] for records in (existing, incoming) if key in records
        )
        action = (
            "inserted"
            if key not in existing
            else "kept" if latest == existing[key] else "updated"
        )
        expected.append((*key, price, landed_at, action))
    assert_same_rows(incremental.silver_upsert_prices(spark, data_dir), expected)


def test_incremental_file_load(spark, data_dir):
    landed_files = list(_get_landed_files(data_dir))
    latest_by_path = {row["path"]: row for row in landed_files}
    paths_before_cutoff = {
        row["path"]
        for row in landed_files
        if row["modification_time"] < incremental.DEFAULT_CUTOFF
    }
    expected = []
    for file in parse_listing(list(latest_by_path.values())):
        is_unchanged = file.landed_at < incremental.DEFAULT_CUTOFF
        status = (
            "unchanged"
            if is_unchanged
            else "rewritten" if file.path in paths_before_cutoff else "new"
        )
        expected.append(
            (
                file.path,
                latest_by_path[file.path]["fetch_id"],
                status,
                len(file.kept),
                file.error is not None,
            )
        )
    assert_same_rows(incremental.incremental_file_load(spark, data_dir), expected)


def test_daily_incremental_run(spark, data_dir, tmp_path):
    def build_daily_fact(landed_files: list[dict], subdir: str) -> dict:
        parsed_files = parse_listing(
            list({row["path"]: row for row in landed_files}.values())
        )
        daily_table = run_sql(
            _write_points(tmp_path / subdir, parsed_files, data_dir),
            with_derived_ctes("FROM daily"),
        )
        return {row[:2]: row[2:] for row in collect_rows(daily_table)}

    landed_files = list(_get_landed_files(data_dir))
    old = build_daily_fact(
        [
            row
            for row in landed_files
            if row["modification_time"] < incremental.DEFAULT_CUTOFF
        ],
        "old",
    )
    new = build_daily_fact(landed_files, "new")
    expected = [(*key, "deleted", *[None] * 5) for key in old.keys() - new.keys()]
    for key, metrics in new.items():
        change_type = (
            "inserted"
            if key not in old
            else "kept" if metrics == old[key] else "updated"
        )
        expected.append((*key, change_type, *metrics))
    assert_same_rows(incremental.daily_incremental_run(spark, data_dir), expected)


def test_feed_range_backfill(spark, data_dir, files):
    prices_before = defaultdict(list)
    backfill_files = defaultdict(list)
    for row in read_rows(data_dir, "price_points"):
        prices_before[row["country"], row["dt"]].append(row["price_eur_mwh"])
    for file in files:
        if file.kind == "prices" and date(2023, 4, 1) <= file.day <= date(2024, 3, 31):
            backfill_files[file.country, file.day].append(file)
    expected = []
    for key in prices_before.keys() | backfill_files.keys():
        partition_files = backfill_files[key]
        prices_after = (
            [point.value for file in partition_files for point in file.kept]
            if partition_files
            else prices_before[key]
        )
        non_null_prices = [value for value in prices_after if value is not None]
        counts = (
            len(partition_files),
            sum(bool(file.error) for file in partition_files),
            len(prices_before[key]),
            len(prices_after),
        )
        expected.append(
            (*key, *counts, fmean(non_null_prices) if non_null_prices else None)
        )
    assert_same_rows(
        incremental.feed_range_backfill(spark, data_dir).drop("n_bytes"), expected
    )


def test_rebuild_drift_audit(spark, data_dir, parsed_dir):
    def read_values_by_key(input_dir: str) -> dict:
        values = defaultdict(set)
        for kind, table in (
            ("prices", "price_points"),
            ("generation", "generation_points"),
        ):
            for row in read_rows(input_dir, table):
                value = row.get("price_eur_mwh", row.get("quantity_mw"))
                values[
                    kind, row["country"], row["datetime_utc"], row.get("psr_type")
                ].add(value)
        return values

    stored = read_values_by_key(data_dir)
    rebuilt = read_values_by_key(parsed_dir)
    counts = defaultdict(lambda: [0] * 4)
    for key in stored.keys() | rebuilt.keys():
        status_index = (
            2
            if key not in rebuilt
            else 3 if key not in stored else stored[key] != rebuilt[key]
        )
        counts[key[0], key[1], key[2] and key[2].date()][status_index] += 1
    assert_same_rows(
        documents.rebuild_drift_audit(spark, data_dir),
        [(*key, *status_counts) for key, status_counts in counts.items()],
    )


def test_document_layout_audit_counts_at_least_as_many_points_as_parser(
    spark, data_dir, files
):
    rows = documents.document_layout_audit(spark, data_dir).collect()
    n_points = sum(
        row.n_elements for row in rows if row.element_path.endswith("/point")
    )
    assert n_points >= sum(len(file.points) for file in files) and bool(rows) == bool(
        files
    )
