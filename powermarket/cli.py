"""Run the electricity market jobs and queries on Spark."""

import argparse
import csv
import dataclasses
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from powermarket import codes
from powermarket.operators import dashboard, monitoring
from powermarket.plans import (
    backfill,
    bronze,
    file_load,
    gold,
    refresh,
    serving,
    silver,
    star_schema,
    upsert,
)
from powermarket.queries.registry import all_queries
from powermarket.session import build_session
from powermarket.sources import bronze_folder
from powermarket.sources.inputs import Inputs, standard_production_types
from powermarket.sources.lake import Lake
from powermarket.sources.provider import Provider
from powermarket.sources.table import PERIODS
from powermarket.sources.warehouse import Warehouse
from powermarket.streaming import ingestion, market

STREAMS = (
    "files-to-gold",
    "feed-status",
    "generation-to-silver",
    "current-market",
    "sliding-prices",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("powermarket").setLevel(logging.INFO)
    return args.command(_RunContext(args)) or 0


@dataclasses.dataclass
class _RunContext:
    """Parsed arguments and lazily initialized resources for a command."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    @cached_property
    def lake(self) -> Lake:
        return Lake.under(self.spark, self.args.lake, period=self.args.period)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.database)

    @cached_property
    def inputs(self) -> Inputs:
        if not self.args.data:
            raise SystemExit("this command needs --data")
        return Inputs(self.spark, self.args.data)

    @property
    def responses(self) -> DataFrame | None:
        return self.table_if_present("feed_responses")

    @property
    def listing(self) -> DataFrame | None:
        if self.args.bronze_folder:
            return bronze_folder.scan(self.spark, self.args.bronze_folder)
        return self.table_if_present("bronze_files")

    @property
    def production_types(self) -> DataFrame:
        custom_types_df = self.table_if_present("production_types")
        return (
            standard_production_types(self.spark)
            if custom_types_df is None
            else custom_types_df
        )

    def table_if_present(self, table_name: str) -> DataFrame | None:
        return (
            self.inputs.read(table_name)
            if self.args.data and self.inputs.has(table_name)
            else None
        )


# Daily job and its individual stages


def _run_fetch(run: _RunContext) -> None:
    """Fetch both feeds for a date range (default: yesterday) and append the responses to feed_responses."""
    args = run.args
    if args.missing:
        date_ranges_df = monitoring.build_refetch_plan(run.inputs.feed_responses)
    else:
        date_ranges_df = monitoring.build_fetch_plan(
            run.spark, args.countries, args.first_day or args.last_day, args.last_day
        )
    _print_report(
        bronze.fetch(
            run.inputs,
            Provider(args.client, args.connections),
            monitoring.explode_date_ranges(date_ranges_df),
        )
    )


def _run_refresh(run: _RunContext) -> int:
    """Run all stages from land through test and print a report. Fails if row counts do not reconcile."""
    report = refresh.full_refresh(
        run.lake, run.warehouse, run.production_types, run.responses, run.listing
    )
    _print_report(dataclasses.asdict(report))
    return 1 if report.n_count_mismatches else 0


def _run_land(run: _RunContext) -> None:
    """Store responses and raw files in bronze, unchanged."""
    bronze.land(run.lake, run.responses, run.listing)


def _run_silver(run: _RunContext) -> None:
    """Parse all bronze files into the two silver tables."""
    feed_reports = silver.rebuild_silver(
        run.lake, bronze.read_landed_files(run.lake), run.production_types
    )
    _print_report([dataclasses.asdict(report) for report in feed_reports])


def _run_gold(run: _RunContext) -> None:
    """Build the two gold tables from silver."""
    _print_report(
        gold.rebuild_gold(run.lake, run.lake.prices.read(), run.lake.generation.read())
    )


def _run_export(run: _RunContext) -> int:
    """Export gold and load it into the warehouse. Fails if row counts do not reconcile."""
    star_schema.load_gold(run.lake, run.warehouse)
    return (
        0
        if star_schema.reconcile_load(run.lake, run.warehouse)
        .filter("NOT matches")
        .isEmpty()
        else 1
    )


def _run_marts(run: _RunContext) -> None:
    """Build the star schema from the warehouse's raw tables."""
    star_schema.build(run.warehouse)


def _run_data_tests(run: _RunContext) -> int:
    """Run the data tests on the star schema. Fails if any test fails."""
    failures = star_schema.report_data_tests(run.warehouse)
    _print_report(failures)
    return 1 if any(failures.values()) else 0


# Incremental jobs


def _run_load(run: _RunContext) -> None:
    """Land new input and incrementally update silver and gold from new and modified files."""
    _run_land(run)
    run_no = file_load.load_changed_files(run.lake, run.production_types)
    file_load.build_ledger_report(run.lake, run_no).groupBy(
        "status", "has_error"
    ).count().show()


def _run_update(run: _RunContext) -> int:
    """Run load, update the marts for changed days only and test them. Fails if row counts do not reconcile."""
    report = refresh.incremental_run(
        run.lake, run.warehouse, run.production_types, run.responses, run.listing
    )
    _print_report(dataclasses.asdict(report))
    return 1 if report.n_count_mismatches else 0


def _run_backfill(run: _RunContext) -> None:
    """Reprocess one feed over a date range and overwrite the stored points for those days."""
    args = run.args
    source = args.bronze_folder or run.inputs.bronze_files
    report_df = backfill.backfill(
        run.lake, source, args.kind, args.first_day, args.last_day
    )
    report_df.groupBy().sum("n_files", "n_bytes", "n_bad_files").show()


def _run_compact(run: _RunContext) -> None:
    """Compact the small files created by appends to silver."""
    silver.compact(run.lake, run.args.max_small_files)


def _run_merge(run: _RunContext) -> None:
    """Upsert parsed points into the current-value tables, keeping the latest version of each key."""
    if (prices_df := run.table_if_present("price_points")) is not None:
        upsert.upsert_prices(run.lake, prices_df, run.args.number)
    if (generation_df := run.table_if_present("generation_points")) is not None:
        upsert.upsert_generation(
            run.lake, generation_df, run.production_types, run.args.number
        )


def _run_stream(run: _RunContext) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    args = run.args
    stream_options = {
        "lake": run.lake,
        "checkpoint": f"{args.lake}/checkpoints/{args.name}",
        "every": args.every,
    }
    match args.name:
        case "files-to-gold" if args.bronze_folder:
            files_df = bronze_folder.stream(run.spark, args.bronze_folder)
            query = ingestion.files_to_gold(
                files_df, run.production_types, **stream_options
            )
        case "files-to-gold":
            query = ingestion.files_to_gold(
                run.inputs.stream("bronze_files"),
                run.production_types,
                **stream_options,
            )
        case "feed-status":
            query = ingestion.feed_status(
                run.inputs.stream("feed_responses"), **stream_options
            )
        case "generation-to-silver":
            query = ingestion.generation_to_silver(
                run.inputs.stream("generation_points"),
                run.production_types,
                **stream_options,
            )
        case "current-market":
            prices_df = run.inputs.stream("price_points")
            generation_df = run.inputs.stream("generation_points")
            query = market.current_market(
                prices_df, generation_df, run.production_types, **stream_options
            )
        case _:
            query = market.sliding_prices(
                run.inputs.stream("price_points"), **stream_options
            )
    query.awaitTermination()


# Queries and exports


def _run_dashboard(run: _RunContext) -> None:
    """Query the stored marts and print each dashboard panel in full as CSV."""
    panels = serving.Panels(
        run.warehouse,
        dashboard.ViewFilter(run.args.countries, run.args.days, run.args.now),
    )
    writer = csv.writer(sys.stdout, lineterminator="\n")
    for name in run.args.panels:
        panel_df = getattr(panels, name)()
        writer.writerow(panel_df.columns)
        writer.writerows(
            panel_df.select(
                *(panel_df[column].cast("string") for column in panel_df.columns)
            ).toLocalIterator()
        )
        print()


def _export_raw_files(run: _RunContext) -> None:
    """Export the bronze feed files to a directory as individual files for use by other tools."""
    _print_report(
        {
            "n_files": bronze_folder.write(
                bronze.read_landed_files(run.lake), run.args.output
            )
        }
    )


def _run_query(run: _RunContext) -> None:
    """Run a query on the input tables and show the first rows or write the result as Parquet."""
    result_df = all_queries()[run.args.name](run.spark, run.args.data)
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show(truncate=False)


def _list_queries(_run: _RunContext) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _print_report(report: dict | list) -> None:
    print(json.dumps(report, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="powermarket", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default, what spark-submit was given"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(command=run)
        return subparser

    lake_options, input_options, warehouse_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_options.add_argument(
        "--lake",
        required=True,
        help="the folder that holds bronze, silver, gold and export",
    )
    lake_options.add_argument(
        "--period",
        choices=PERIODS,
        default=Lake.period,
        help="the time span of a partition",
    )
    input_options.add_argument(
        "--data", help="a folder of input tables; each is used if it is there"
    )
    input_options.add_argument(
        "--bronze-folder", help="a folder of raw files, read in place of bronze_files"
    )
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse's tables"
    )
    warehouse_options.add_argument(
        "--database", default=Warehouse.database, help="their database in the catalog"
    )

    now = datetime.now(UTC)
    fetch_parser = add_command("fetch", _run_fetch)
    fetch_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    fetch_parser.add_argument(
        "--client",
        required=True,
        type=pkgutil.resolve_name,
        help="the client, as module:function",
    )
    fetch_parser.add_argument(
        "--connections",
        type=int,
        default=Provider.connections,
        help="calls that may run at once",
    )
    fetch_parser.add_argument(
        "--countries",
        nargs="+",
        default=list(codes.COUNTRY_NAMES),
        help="country codes",
    )
    fetch_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="by default, the last day"
    )
    fetch_parser.add_argument(
        "--last-day", type=date.fromisoformat, default=now.date() - timedelta(days=1)
    )
    fetch_parser.add_argument(
        "--missing",
        action="store_true",
        help="instead, fetch every day that has not succeeded yet",
    )

    add_command("refresh", _run_refresh, lake_options, input_options, warehouse_options)
    add_command("land", _run_land, lake_options, input_options)
    add_command("silver", _run_silver, lake_options).add_argument(
        "--data", help="a folder that holds production_types"
    )
    add_command("gold", _run_gold, lake_options)
    add_command("export", _run_export, lake_options, warehouse_options)
    add_command("marts", _run_marts, warehouse_options)
    add_command("test", _run_data_tests, warehouse_options)
    add_command("load", _run_load, lake_options, input_options)
    add_command("update", _run_update, lake_options, input_options, warehouse_options)
    add_command("compact", _run_compact, lake_options).add_argument(
        "--max-small-files", type=int, default=4, help="per partition"
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, lake_options, input_options
    )
    backfill_parser.add_argument("kind", choices=codes.FEEDS)
    backfill_parser.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", required=True, type=date.fromisoformat)

    merge_parser = add_command("merge", _run_merge, lake_options)
    merge_parser.add_argument(
        "--data",
        required=True,
        help="a folder that holds price_points, generation_points or both",
    )
    merge_parser.add_argument(
        "--number",
        required=True,
        type=int,
        help="stamped on the rows that this merge changes",
    )

    stream_parser = add_command("stream", _run_stream, lake_options, input_options)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    dashboard_parser = add_command("dashboard", _run_dashboard, warehouse_options)
    dashboard_parser.add_argument(
        "--panels",
        nargs="+",
        choices=serving.PANELS,
        default=serving.PANELS,
        help="all by default",
    )
    dashboard_parser.add_argument(
        "--countries", nargs="*", help="country codes; all by default"
    )
    dashboard_parser.add_argument(
        "--days",
        type=int,
        default=dashboard.DEFAULT_DAYS,
        help="days of history, 1 to 30",
    )
    dashboard_parser.add_argument(
        "--now", type=datetime.fromisoformat, default=now, help="an ISO time"
    )

    add_command("raw-files", _export_raw_files, lake_options).add_argument(
        "--output", required=True, help="the folder to write to"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    add_command("list", _list_queries)
    return parser
