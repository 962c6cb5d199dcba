"""Incrementally load new and rewritten files from the bronze store.

A new file only adds rows. A rewritten file must first have its old rows retracted, but silver rows have
no file lineage, and two files may contain the same row. Points are therefore also stored with their
source path, and the affected silver country-days are recomputed from the remaining files.

The ledger is append-only. A run writes a pending entry per file with the days it will add rows to, loads
the data, then marks the file as done. After an interruption the file is treated as rewritten: any rows
it wrote to the recorded days are retracted, even if its content has changed again in the meantime.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    when,
)

from powermarket.functions import utc
from powermarket.functions.frames import broadcast_if_small
from powermarket.operators import parsing, silver, versions
from powermarket.plans.bronze import read_landed_files
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.country_days import CountryDays
from powermarket.plans.gold import refresh_gold_from_silver
from powermarket.plans.silver import append_points, record_errors
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import temporary_scratch

# Columns that distinguish versions of the same path.
_VERSION_COLUMNS = ["fetch_id", "modification_time"]


def load_changed_files(
    lake: Lake,
    production_types: DataFrame,
    with_gold: bool = True,
    pass_on: Callable[[CountryDays, int], None] | None = None,
) -> int:
    """Sync silver, and optionally gold, with the bronze store. Return the ledger run number.

    The ``pass_on`` callback receives the refreshed gold country-days and the run number before any file is
    marked as done. Its downstream writes are therefore retried after an interruption, and must be idempotent.
    """
    landed_files = read_landed_files(lake)
    ledger = lake.file_ledger.read()
    run_no = (ledger.agg(F.max("run_no")).first()[0] or 0) + 1
    with temporary_scratch(lake.spark) as scratch:
        changed = scratch.keep(_find_changed_files(landed_files, ledger))
        partitions = lake.files.partitions_of(changed)
        if not partitions:
            return run_no

        changed_paths = broadcast_if_small(changed.select("path"))
        payloads = lake.files.read(partitions).join(changed_paths, "path", "left_semi")
        parsed = scratch.keep(parsing.parse_files(payloads, keep=("fetch_id",)))
        entries = scratch.keep(
            _build_pending_entries(parsed, run_no).join(
                changed.select("path", "old_days"), "path"
            )
        )
        lake.file_ledger.append(entries)

        def get_country_days(days: Column) -> CountryDays:
            return CountryDays.in_lake(
                lake, entries.select("country", explode(days).alias("date")).distinct()
            )

        old_days = col("old_days")
        new_days = col("days")
        days_to_append, *_ = run_concurrently(
            lake.spark,
            lambda: get_country_days(new_days),
            lambda: _retract_file_points(
                lake, entries, get_country_days(old_days), production_types
            ),
            lambda: record_errors(lake, parsed),
        )
        _append_file_points(
            lake, parsing.points(parsed), days_to_append, production_types
        )
        if with_gold:
            affected_days = get_country_days(array_union(old_days, new_days))
            refresh_gold_from_silver(lake, affected_days)
            if pass_on:
                pass_on(affected_days, run_no)
        lake.file_ledger.append(
            entries.withColumns({"is_done": lit(True), "old_days": array()})
        )
    return run_no


def build_ledger_report(lake: Lake, run_no: int) -> DataFrame:
    """List every file loaded as of ``run_no``, with its status in that run: new, rewritten or unchanged."""
    completed = lake.file_ledger.read().filter(
        col("is_done") & (col("run_no") <= run_no)
    )
    files = completed.groupBy("path").agg(
        F.min("run_no").alias("first_run_no"),
        F.max(struct("run_no", "fetch_id", "n_points", "has_error")).alias("last"),
    )
    status = (
        when(col("first_run_no") == run_no, "new")
        .when(col("last.run_no") == run_no, "rewritten")
        .otherwise("unchanged")
    )
    return files.select(
        "path",
        "last.fetch_id",
        status.alias("status"),
        "last.n_points",
        "last.has_error",
    )


def _find_changed_files(landed_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the feed files whose current version is not marked as done, with the days earlier versions affected."""
    latest_entries = versions.get_latest_records(
        ledger, ["path"], ["run_no", "is_done"]
    ).select(
        "path",
        when(col("is_done"), struct(*_VERSION_COLUMNS)).alias("loaded"),
        array_union("days", "old_days").alias("days"),
    )
    return (
        parsing.feed_files(landed_files)
        .join(latest_entries, "path", "left")
        .filter(~struct(*_VERSION_COLUMNS).eqNullSafe(col("loaded")))
        .select("path", "kind", "dt", coalesce("days", array()).alias("old_days"))
    )


def _build_pending_entries(parsed: DataFrame, run_no: int) -> DataFrame:
    """Build a pending ledger entry per parsed file with its version, point count and dates, including null."""
    daily_counts = (
        parsing.points(parsed)
        .groupBy("path", utc.date("datetime_utc").alias("day"))
        .count()
    )
    # Wrap the date in a struct because collect_list drops nulls.
    day_list = collect_list(struct("day")).alias("found")
    file_stats = daily_counts.groupBy("path").agg(
        F.sum("count").alias("n_points"), day_list
    )
    files = parsed.groupBy("path", "kind", "country", *_VERSION_COLUMNS).agg(
        (count("error") > 0).alias("has_error")
    )
    return files.join(file_stats, "path", "left").select(
        "path",
        "kind",
        "country",
        lit(run_no).alias("run_no"),
        lit(False).alias("is_done"),
        *_VERSION_COLUMNS,
        coalesce("n_points", lit(0)).alias("n_points"),
        "has_error",
        coalesce("found.day", array()).alias("days"),
    )


def _retract_file_points(
    lake: Lake, files: DataFrame, days: CountryDays, production_types: DataFrame
) -> None:
    """Delete the points of ``files`` from silver unless another file contains them. ``days`` must cover the points."""
    if not days.partitions:
        return
    lake.file_points.rewrite(
        days.partitions, lambda stored: stored.join(files, "path", "left_anti")
    )

    remaining = days.read(lake.file_points)
    prices = silver.silver_prices(silver.price_points(remaining))
    generation = silver.build_silver_generation(
        silver.generation_points(remaining), production_types
    )
    run_concurrently(
        lake.spark,
        lambda: days.write(lake.prices, prices),
        lambda: days.write(lake.generation, generation),
    )


def _append_file_points(
    lake: Lake, points: DataFrame, days: CountryDays, production_types: DataFrame
) -> None:
    """Append ``points`` to silver and, with their source paths, to ``lake.file_points``. ``days`` must cover them."""
    run_concurrently(
        lake.spark,
        lambda: lake.file_points.append(points),
        lambda: append_points(lake, points, days, production_types),
    )
