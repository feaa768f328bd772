"""CLI entry point: `python -m planledger <command>`. Cluster settings come from the Spark configuration."""

import argparse
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from planledger.history import read_history, recorded
from planledger.plans import (
    loads,
    maintenance,
    monthly_close,
    publishing,
    repairs,
    star_schema,
    version_history,
)
from planledger.queries.catalog import QUERIES
from planledger.reports.quality import fact_integrity
from planledger.session import build_session
from planledger.sources.database_schema import build_ddl_statements
from planledger.sources.jdbc import Database
from planledger.sources.tables import FACT
from planledger.sources.warehouse import Warehouse
from planledger.sources.workbooks import read_workbooks_strict
from planledger.streaming import ingest, runner, summaries
from planledger.thresholds import Thresholds

_MAX_DISPLAY_ROWS = 50

_SHEET_HELP = "a workbook, a folder of workbooks, or sheet rows in a *.parquet table"
_FILES_HELP = "a folder of files, or a *.parquet archive of them"
_TABLE_HELP = "a Parquet path or a catalog table"


def _resolve_files(spark: SparkSession, location: str) -> str:
    return location


def _read_sheet(spark: SparkSession, location: str) -> DataFrame:
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location)
    return read_workbooks_strict(spark, location)


def _table(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.parquet(location)
        if "/" in location or location.endswith(".parquet")
        else spark.table(location)
    )


_INPUT_HELP = {
    _resolve_files: _FILES_HELP,
    _read_sheet: _SHEET_HELP,
    _table: _TABLE_HELP,
}

# Command -> (input reader, job). Each job takes the input and a warehouse.
_WAREHOUSE_JOBS = {
    "land-workbooks": (_resolve_files, loads.land_workbooks),
    "load-workbooks": (_resolve_files, loads.load_workbooks),
    "load-csv": (_resolve_files, loads.load_csv_files),
    "load-if-valid": (_read_sheet, loads.load_if_valid),
    "load-feed": (_table, loads.load_feed),
    "replace": (_read_sheet, loads.replace_fact),
    "rebuild": (_read_sheet, loads.rebuild_serving_layer),
    "reload-months": (_read_sheet, maintenance.reload_months),
    "merge-corrections": (_table, maintenance.merge_corrections),
    "append-lines": (_table, maintenance.append_new_lines),
    "conform": (_table, repairs.store_conformed_fact),
    "store-for-lookups": (_table, loads.store_for_lookups),
    "store-totals": (_table, maintenance.store_segment_totals),
    "add-to-totals": (_table, maintenance.add_to_segment_totals),
}

# Command -> (input reader, job). Each job takes the input and an output folder.
_OUTPUT_JOBS = {
    "export-csv": (_read_sheet, publishing.export_csv),
    "star-schema": (_table, star_schema.build_star_schema),
    "relativities": (_table, publishing.store_relativities),
    "peer-groups": (_table, publishing.store_peer_groups),
}

# Command -> job. Each job takes the fact table, an output folder and alert thresholds.
_REPORT_JOBS = {
    "reports": publishing.store_reports,
    "charts": publishing.refresh_charts,
}

# Command -> job. Each job takes a sheet, its source name, an output folder and alert thresholds.
_DASHBOARD_JOBS = {
    "export-dashboard": publishing.export_dashboard,
    "archive-dashboard": publishing.archive_dashboard,
}

# Command -> (stream reader, job, whether the job needs the fact table).
_STREAM_JOBS = {
    "watch-workbooks": (runner.stream_workbooks, ingest.ingest_workbooks, False),
    "watch-lines": (runner.stream_sent_lines, ingest.ingest_new_lines, False),
    "watch-regions": (runner.stream_sent_lines, summaries.regional_kpis, False),
    "watch-arrivals": (runner.stream_sent_lines, summaries.arrival_monitor, False),
    "watch-cost-alerts": (runner.stream_sent_lines, summaries.cost_alerts, True),
    "watch-corrections": (runner.stream_sent_lines, summaries.corrected_totals, True),
}


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database, options.table)


def _run_warehouse_job(spark: SparkSession, options: argparse.Namespace):
    reader, job = _WAREHOUSE_JOBS[options.command]
    with recorded(spark, options.warehouse, options.command, options.input):
        return job(reader(spark, options.input), _build_warehouse(spark, options))


def _run_output_job(spark: SparkSession, options: argparse.Namespace):
    reader, job = _OUTPUT_JOBS[options.command]
    with recorded(spark, options.output, options.command, options.input):
        return job(reader(spark, options.input), options.output)


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(options.min_lives, options.loss_pct, options.rise_pct)


def _run_report_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    with recorded(spark, options.output, options.command, options.input):
        return _REPORT_JOBS[options.command](
            _table(spark, options.input), options.output, _build_thresholds(options)
        )


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reader, job, needs_fact = _STREAM_JOBS[options.command]
    inputs = [
        reader(spark, options.input),
        *([_table(spark, options.fact)] if needs_fact else []),
    ]
    return job(*inputs, options.output, every=options.every).result()


def _run_dashboard_job(spark: SparkSession, options: argparse.Namespace) -> str:
    source_name = posixpath.basename(options.input.rstrip("/"))
    with recorded(spark, options.output, options.command, options.input):
        sheet_df = _read_sheet(spark, options.input)
        return _DASHBOARD_JOBS[options.command](
            sheet_df, source_name, options.output, _build_thresholds(options)
        )


def _run_close_month(spark: SparkSession, options: argparse.Namespace) -> None:
    with recorded(
        spark, options.warehouse, options.command, f"{options.input}, {options.extract}"
    ):
        inputs = _table(spark, options.input), _read_sheet(spark, options.extract)
        monthly_close.close_month(*inputs, _build_warehouse(spark, options))


def _run_keep_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    with recorded(spark, options.warehouse, options.command, options.input):
        inputs = _table(spark, options.input), _table(spark, options.fact)
        version_history.store_history(*inputs, _build_warehouse(spark, options))


def _run_as_of(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    snapshot_df = version_history.fact_as_of(
        _build_warehouse(spark, options), options.moment
    )
    return snapshot_df.write.parquet(options.output) if options.output else snapshot_df


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    with recorded(spark, options.warehouse, options.command, None):
        maintenance.compact_fact(_build_warehouse(spark, options))


def _run_verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a warehouse's fact table, failing on duplicate IDs, constraint violations or uncleaned rows."""
    table = _build_warehouse(spark, options).fact
    if violations := fact_integrity(table.read()).filter("violations > 0").collect():
        raise SystemExit(
            "\n".join(f"{check}: {row_count} rows" for check, row_count in violations)
        )
    print(f"{table.name} is sound")


def _run_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the most recently completed batch jobs for a folder, with their inputs and counts."""
    read_history(spark, options.input).show(
        _MAX_DISPLAY_ROWS, truncate=False, vertical=True
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(options.url, properties, options.connections)
    return publishing.publish_to_database(
        _table(spark, options.input), database, options.table
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a data folder, and preview the result or write it to Parquet."""
    result_df = QUERIES[options.name](spark, options.data)
    return result_df.write.parquet(options.output) if options.output else result_df


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on a warehouse's fact table and views."""
    warehouse = _build_warehouse(spark, options)
    warehouse.define_views()
    spark.catalog.setCurrentDatabase(warehouse.database)
    return spark.sql(options.statement)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="planledger", description="Health-plan portfolio analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        doc_source: Callable,
        handler: Callable,
        input_help: str | None = None,
    ) -> argparse.ArgumentParser:
        summary = _get_doc_summary(doc_source)
        command = commands.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(run=handler)
        if input_help:
            command.add_argument("input", help=input_help)
        return command

    def add_warehouse_args(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        command.add_argument(
            "--database", default="default", help="the warehouse's catalog database"
        )
        command.add_argument("--table", default=FACT, help="the name of its fact table")
        return command

    def add_output_arg(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--output", required=True, help="the folder to write into")
        return command

    def add_threshold_args(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--min-lives",
            type=int,
            help="the fewest lives to trust a ratio on (%(default)s)",
        )
        command.add_argument(
            "--loss-pct",
            type=float,
            help="the loss ratio above which growth is risky (%(default)s)",
        )
        command.add_argument(
            "--rise-pct",
            type=float,
            help="the rise in cost per life to alert above (%(default)s)",
        )
        command.set_defaults(**Thresholds()._asdict())

    for name, (reader, job) in _WAREHOUSE_JOBS.items():
        add_warehouse_args(
            add_command(name, job, _run_warehouse_job, _INPUT_HELP[reader])
        )
    add_warehouse_args(add_command("sql", _run_sql, _run_sql)).add_argument("statement")
    close = add_warehouse_args(
        add_command(
            "close-month",
            monthly_close.close_month,
            _run_close_month,
            f"the sent lines: {_TABLE_HELP}",
        )
    )
    close.add_argument("--extract", required=True, help=_SHEET_HELP)
    versions = add_warehouse_args(
        add_command(
            "keep-versions",
            version_history.store_history,
            _run_keep_versions,
            _TABLE_HELP,
        )
    )
    versions.add_argument(
        "--fact", required=True, help=f"the fact before any of the lines: {_TABLE_HELP}"
    )
    as_of = add_warehouse_args(
        add_command("as-of", version_history.fact_as_of, _run_as_of)
    )
    as_of.add_argument(
        "moment",
        type=datetime.fromisoformat,
        help="a date and time, such as 2025-08-31T23:59",
    )
    as_of.add_argument("--output", help="a new folder for the rows, as Parquet")
    add_warehouse_args(add_command("compact", maintenance.compact_fact, _run_compact))
    add_warehouse_args(add_command("verify", _run_verify, _run_verify))
    add_command(
        "history", _run_history, _run_history, "a warehouse or an output folder"
    )

    for name, (reader, job) in _OUTPUT_JOBS.items():
        add_output_arg(add_command(name, job, _run_output_job, _INPUT_HELP[reader]))
    for name, job in _REPORT_JOBS.items():
        add_threshold_args(
            add_output_arg(add_command(name, job, _run_report_job, _TABLE_HELP))
        )
    for name, job in _DASHBOARD_JOBS.items():
        add_threshold_args(
            add_output_arg(add_command(name, job, _run_dashboard_job, _SHEET_HELP))
        )

    publish = add_command(
        "publish", publishing.publish_to_database, _run_publish, _TABLE_HELP
    )
    publish.add_argument("--url", required=True, help="the JDBC address")
    publish.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as user and password",
    )
    publish.add_argument("--table", default=FACT, help="the table to replace")
    publish.add_argument(
        "--connections", type=int, default=8, help="how many connections to use at once"
    )

    for name, (_, job, needs_fact) in _STREAM_JOBS.items():
        watch = add_output_arg(
            add_command(name, job, _run_stream_job, "the folder that files arrive in")
        )
        watch.add_argument(
            "--every", help="keep running, with a batch this often, such as '1 minute'"
        )
        if needs_fact:
            watch.add_argument("--fact", required=True, help=_TABLE_HELP)

    query = add_command("query", _run_query, _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    commands.add_parser("list", help="List the named queries.")
    schema = commands.add_parser(
        "database-schema", help="Print the SQL that prepares a database for publishing."
    )
    schema.add_argument("--table", default=FACT, help="the name of the fact table")
    return parser


def _show_result(result) -> None:
    """Show any DataFrames in a job's result. Jobs log their own counts."""
    outputs = (
        result.checks.values() if isinstance(result, loads.LoadReport) else [result]
    )
    for output in outputs:
        if isinstance(output, DataFrame):
            output.show(_MAX_DISPLAY_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:34}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
    elif options.command == "database-schema":
        print(
            "\n".join(
                f"{statement};" for statement in build_ddl_statements(options.table)
            )
        )
    else:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("planledger").setLevel(logging.INFO)
        _show_result(options.run(build_session(), options))
