"""Run one job and stop. The exit status tells a scheduler whether it succeeded."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from triagelake.operators.deliveries import parse_summary_blocks
from triagelake.plans import (
    batch_refresh,
    dashboards,
    inventory,
    live_refresh,
    workbook_delivery,
)
from triagelake.plans.bronze import read_bronze_datasets
from triagelake.plans.gold import (
    REPORT_TABLES,
    build_dashboard_tables,
    build_report_tables,
)
from triagelake.plans.silver import run_quality_gate
from triagelake.queries import (
    dashboard,
    gold,
    identity,
    ingestion,
    live,
    models,
    quality,
)
from triagelake.session import build_session
from triagelake.sources.broker import stream_topic
from triagelake.sources.csv_files import stream_csv_lines
from triagelake.sources.datasets import MESSAGE_COLUMNS, MONTHLY_SUMMARY, to_ddl_schema
from triagelake.sources.lakehouse import LAYER_NAMES, Lakehouse, stream_files
from triagelake.sources.tables import Source, SourceTables, StoredSilver
from triagelake.streaming.monthly_merge import merge_deliveries

QUERIES: dict[str, Callable[..., DataFrame]] = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (ingestion, gold, dashboard, live, quality, identity, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0


def refresh_batch(options: Namespace) -> None:
    """Load the six CSV files into Bronze, clean them into Silver and rebuild the Gold summary tables."""
    counts = batch_refresh.refresh_batch(
        options.raw,
        _build_lakehouse(options),
        resume=options.resume,
        max_failing_percent=options.max_failing_percent,
        multiline=False if options.single_line_records else None,
    )
    _show(counts, options)


def check_bronze(options: Namespace) -> int:
    """Check the Bronze tables, store the failing rows, and exit with 1 if any check fails."""
    lakehouse = _build_lakehouse(options)
    report = run_quality_gate(
        read_bronze_datasets(lakehouse.bronze),
        lakehouse.audit,
        options.max_failing_percent,
    )
    _show(report.orderBy("passed", "dataset", "check_name"), options)
    return 0 if report.filter(~col("passed")).isEmpty() else 1


def build_reports(options: Namespace) -> None:
    """Build the eleven detailed report tables from Silver, in a layer of their own."""
    lakehouse = _build_lakehouse(options)
    reports = lakehouse.extra_layer("reports", options.reports)
    build_report_tables(StoredSilver(lakehouse.silver), reports)
    _show(inventory.table_sizes(reports, REPORT_TABLES), options)


def merge_files(options: Namespace) -> None:
    """Merge the monthly files that were delivered since the last run into the Silver summary."""
    lakehouse = _build_lakehouse(options)
    merge_deliveries(
        stream_csv_lines(lakehouse.spark, options.inbox),
        lakehouse,
        parse_summary_blocks,
    )
    _show(inventory.layer_row_counts(lakehouse.silver, [MONTHLY_SUMMARY.name]), options)


def deliver_workbooks(options: Namespace) -> None:
    """Add newly published workbooks to the detailed report, and bring its two Gold summaries up to date."""
    lakehouse = _build_lakehouse(options)
    tables = SourceTables(lakehouse.spark, options.workbooks)
    workbook_delivery.deliver_workbooks(
        tables.read("workbook_sheets"), tables.read("workbook_rows"), lakehouse
    )
    _show(
        inventory.layer_row_counts(
            lakehouse.gold, workbook_delivery.DETAILED_SUMMARIES
        ),
        options,
    )


def statistics_page(options: Namespace) -> None:
    """Show every tile of the statistics dashboard from the stored Gold tables."""
    lakehouse = _build_lakehouse(options)
    if options.rebuild:
        build_dashboard_tables(StoredSilver(lakehouse.silver), lakehouse.gold)
    slicers = {
        name: getattr(options, name)
        for name in ("first_day", "last_day", "min_attendances", "breakdowns")
    }
    chosen = {name: value for name, value in slicers.items() if value is not None}
    _show(dashboards.statistics_page(lakehouse.gold, **chosen), options)


def live_page(options: Namespace) -> None:
    """Show every tile of the live dashboard from the published snapshot."""
    _show(
        dashboards.live_page(
            _build_lakehouse(options).gold, options.hospitals, options.dispositions
        ),
        options,
    )


def refresh_live(options: Namespace) -> None:
    """Capture new arrival messages, deduplicate them and republish the live snapshot."""
    lakehouse = _build_lakehouse(options)
    if options.brokers:
        messages = stream_topic(lakehouse.spark, options.brokers, options.topic)
    else:
        messages = stream_files(
            lakehouse.spark, options.messages, to_ddl_schema(MESSAGE_COLUMNS)
        )
    _show(
        live_refresh.refresh_live(messages, lakehouse, forget_ids=options.forget_ids),
        options,
    )


def refresh_monitors(options: Namespace) -> None:
    """Bring the hourly counts, leaving rates, trust board and daily estimates up to date with Bronze."""
    _show(live_refresh.refresh_monitors(_build_lakehouse(options)), options)


def list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:40} {inspect.getdoc(query).splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run a ready-made query on a folder of raw Parquet tables, or a report on a lakehouse."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    if not options.tables and not (
        options.lakehouse and parameters["source"].annotation == Source
    ):
        raise SystemExit(f"{options.name} needs --tables")

    lakehouse = _build_lakehouse(options) if options.lakehouse else None
    target = {"lakehouse": lakehouse} if "lakehouse" in parameters else {}
    result = query(build_session(options.master), options.tables or lakehouse, **target)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _build_lakehouse(options: Namespace) -> Lakehouse:
    elsewhere = {
        name: getattr(options, name)
        for name in LAYER_NAMES
        if getattr(options, name) is not None
    }
    return Lakehouse.under(
        build_session(options.master),
        options.lakehouse,
        options.schema_prefix,
        elsewhere=elsewhere,
    )


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="triagelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], int | None]) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_job(
        command: Callable[[Namespace], int | None], needs_lakehouse: bool = True
    ) -> ArgumentParser:
        job = add(command)
        job.add_argument(
            "--lakehouse",
            required=needs_lakehouse,
            help="the folder that holds the layers",
        )
        for name in LAYER_NAMES:
            job.add_argument(f"--{name}", help=f"another location for the {name} layer")
        job.add_argument(
            "--schema-prefix",
            default="",
            help="put before the layers' names in the catalog",
        )
        job.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        job.add_argument(
            "--show", type=int, default=50, help="how many rows of the result to print"
        )
        return job

    batch = add_job(refresh_batch)
    batch.add_argument(
        "--raw", required=True, help="the folder of the six published CSV files"
    )
    batch.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that a failed run completed",
    )
    batch.add_argument(
        "--max-failing-percent",
        type=float,
        help="stop after Bronze if more rows fail any check",
    )
    batch.add_argument(
        "--single-line-records",
        action="store_true",
        help="no cell has a line break; saves a scan",
    )

    check = add_job(check_bronze)
    check.add_argument(
        "--max-failing-percent",
        type=float,
        default=1,
        help="the share of rows that may fail a check",
    )

    add_job(build_reports).add_argument(
        "--reports", required=True, help="the location of the report tables"
    )
    add_job(merge_files).add_argument(
        "--inbox", required=True, help="the folder that monthly files are put in"
    )
    add_job(deliver_workbooks).add_argument(
        "--workbooks", required=True, help="the folder of the workbook tables"
    )

    page = add_job(statistics_page)
    page.add_argument(
        "--rebuild",
        action="store_true",
        help="first rebuild the dashboard's tables from Silver",
    )
    page.add_argument(
        "--first-day", type=date.fromisoformat, help="where the trend starts"
    )
    page.add_argument(
        "--last-day", type=date.fromisoformat, help="where the trend ends"
    )
    page.add_argument(
        "--min-attendances",
        type=int,
        help="the size from which a trust can be among the worst",
    )
    page.add_argument(
        "--breakdowns", nargs="+", help="the breakdown types of the patient mix"
    )

    arrivals = add_job(live_page)
    arrivals.add_argument("--hospitals", nargs="+", help="show only these hospitals")
    arrivals.add_argument("--dispositions", nargs="+", help="show only these outcomes")

    feed = add_job(refresh_live)
    origin = feed.add_mutually_exclusive_group(required=True)
    origin.add_argument("--messages", help="a folder of Parquet files of messages")
    origin.add_argument("--brokers", help="the Kafka bootstrap servers")
    feed.add_argument(
        "--topic", default="arrivals", help="the topic to read from the brokers"
    )
    feed.add_argument(
        "--forget-ids",
        action="store_true",
        help="remember ids for ten minutes only; give it every run",
    )

    add_job(refresh_monitors)
    add(list_queries)

    query = add_job(run_query, needs_lakehouse=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name from list-queries"
    )
    query.add_argument("--tables", help="the folder of raw Parquet tables")
    query.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of printing",
    )
    return parser
