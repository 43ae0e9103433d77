"""Command-line interface. Any failure exits the process with a non-zero status."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from spokeworks.catalog import QUERIES, is_batch_job, summary
from spokeworks.domain import SEPARATOR, STANDARD_POLICY, Policy, read_riders
from spokeworks.functions.tariffs import Tariff
from spokeworks.plans import refresh
from spokeworks.plans.editing import update_table
from spokeworks.plans.enrichment import control_totals, files_to_reports
from spokeworks.plans.imports import FILE_TYPES, import_files
from spokeworks.plans.loading import load_feeds, load_table
from spokeworks.plans.queries import jdbc_sink, run_sql, get_or_create_riders
from spokeworks.session import build_session
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.jdbc import Database
from spokeworks.sources.tables import Table, TableSpec, publish
from spokeworks.sources.transfers import copy_tables, insert_rows
from spokeworks.streaming import rentals, riders, trips
from spokeworks.streaming.runner import table_stream, text_stream

# Maps each streaming job name to its function and source table. Trip files have no source table and are read as text.
STREAMS = {
    "trip-files": (trips.load_trip_files, None),
    "repairs": (trips.track_repairs, "trip_records"),
    "home-locations": (trips.track_home_locations, "trip_records"),
    "hourly-revenue": (rentals.track_hourly_revenue, "rentals"),
    "accounts": (rentals.track_accounts, "rentals"),
    "sessions": (rentals.track_sessions, "rentals"),
    "riders": (riders.track_riders, "user_updates"),
}

_OPTION_TYPES = {int: int, float: float, str: str, date: date.fromisoformat}


def load(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load a delivery's user, record and bike directories into keyed tables."""
    for name, table in load_feeds(
        spark, args.input_dir, args.output_dir, args.separator, _policy_from_args(args)
    ).items():
        print(f"{name}: {table.read().count()} rows")


def load_and_enrich(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery, then infer rider locations, compute fares and build the repair table."""
    control_totals(
        files_to_reports(
            spark,
            args.input_dir,
            args.output_dir,
            args.separator,
            _policy_from_args(args),
        )
    ).show()


def load_any(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load headerless text files into a table with the given columns and key, creating it if needed."""
    table = load_table(
        spark,
        args.path,
        args.output_dir,
        args.name,
        args.columns,
        args.key,
        args.separator,
    )
    print(f"{args.name}: {table.read().count()} rows")


def define(spark: SparkSession, args: Namespace) -> None:
    """Create an empty table with validated string columns, a key and an update rule, if it does not exist."""
    Table(spark, args.table).define(
        TableSpec(args.columns, args.key, _parse_key_value_pairs(args.on_update))
    )


def widen(spark: SparkSession, args: Namespace) -> None:
    """Add nullable columns to a stored table."""
    Table(spark, args.table).add_columns(_parse_key_value_pairs(args.columns))


def update(spark: SparkSession, args: Namespace) -> None:
    """Update a stored table with Spark SQL expressions, enforcing its key, constraints and update rule."""
    source_df = Table(spark, args.source).read() if args.source else None
    update_table(
        Table(spark, args.table),
        _parse_key_value_pairs(args.assignments),
        args.where,
        source_df,
        args.on,
    )


def register(spark: SparkSession, args: Namespace) -> None:
    """Register a stored table in the Spark catalog and keep the entry in sync."""
    Table(spark, args.table).register(args.name)


def import_with_headers(spark: SparkSession, args: Namespace) -> None:
    """Import workbooks or text files with headers, accepting or rejecting each file as a whole."""
    result = import_files(
        spark, args.file_type, args.path, args.table, args.columns, args.separator
    )
    print(f"{result.table.path}: {result.table.read().count()} rows")
    for outcome, count in sorted(
        result.files.read().groupBy("outcome").count().collect()
    ):
        print(f"{result.files.path}: {count} {outcome}")
    print(f"{result.rejected.path}: {result.rejected.read().count()} faults")


def merge_trips(spark: SparkSession, args: Namespace) -> None:
    """Merge the trip_records of a named delivery into a stored result."""
    records = read_dataset(spark, args.data_dir, "trip_records")
    policy = _policy_from_args(args)
    if args.result == "repair":
        refresh.refresh_repair_report(args.output_dir, records, args.delivery)
    elif args.result == "locations":
        table = get_or_create_riders(spark, args.data_dir, args.output_dir, policy)
        refresh.refresh_rider_locations(
            table, args.output_dir, records, args.delivery, policy.evening
        )
    else:
        refresh.publish_by_day(
            f"{args.output_dir}/trips_by_day", records, args.delivery, policy.tariff
        )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export riders to a relational database and verify that the written rows match the source."""
    exported_df = jdbc_sink(
        spark, args.data_dir, args.output_dir, _database_from_args(args), args.table
    )
    print(f"{args.table}: {exported_df.count()} rows")


def export_any(spark: SparkSession, args: Namespace) -> None:
    """Append the rows of a stored table, specified by path or name, to a new or existing database table."""
    table = Table(spark, args.table)
    count = insert_rows(
        table.read() if table.exists else spark.table(args.table),
        _database_from_args(args),
        args.target,
    )
    print(f"{args.target}: {count} rows added")


def copy(spark: SparkSession, args: Namespace) -> None:
    """Copy tables from a relational database into stored tables with the same names."""
    for name, table in copy_tables(
        spark, _database_from_args(args), args.tables, args.output_dir
    ).items():
        print(f"{name}: {table.read().count()} rows")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the input tables and write the output to the 'result' table."""
    run_sql(
        spark,
        args.data_dir,
        args.statement,
        _parse_key_value_pairs(args.param),
        args.output_dir,
        _parse_key_value_pairs(args.table),
    ).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    job, source_table = STREAMS[args.job]
    policy = _policy_from_args(args)
    job_params = inspect.signature(job).parameters
    options = {
        "every": args.every,
        "separator": args.separator,
        "tariff": policy.tariff,
    }
    options |= {"evening": policy.evening, "fee": policy.fee}
    if job_params.keys() & {"accounts", "riders"} and not args.data_dir:
        raise SystemExit(f"{args.job} needs --data-dir for its starting state")
    if "accounts" in job_params:
        options["accounts"] = read_dataset(spark, args.data_dir, "accounts")
    if "riders" in job_params:
        options["riders"] = read_riders(spark, args.data_dir)
    if source_table:
        stream_df = table_stream(
            spark, args.landing, source_table, args.files_per_batch
        )
    else:
        stream_df = text_stream(spark, args.landing, args.files_per_batch)
    job(
        stream_df,
        args.output_dir,
        **{name: value for name, value in options.items() if name in job_params},
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a batch job, check, report or model against a directory of input tables."""
    query, options = QUERIES[args.query], vars(args)
    query_params = inspect.signature(query).parameters
    if "policy" in query_params:
        options["policy"] = _policy_from_args(args)
    result = query(
        spark,
        **{name: value for name, value in options.items() if name in query_params},
    )
    (
        result
        if is_batch_job(query)
        else publish(result, args.output_dir, f"{args.query}_result")
    ).show()


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the version and the first rows of a stored table."""
    table = Table(spark, args.table)
    table.read().show()
    print(f"version {table.version}, latest changes: {table.changes[-5:]}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spokeworks", description="Load, maintain and analyse bike-share tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *positional: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary(action), description=summary(action)
        )
        subparser.set_defaults(action=action)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    for name, action in (("load", load), ("files-to-reports", load_and_enrich)):
        subparser = _add_policy_options(
            add_command(name, action, "input_dir", "output_dir")
        )
        subparser.add_argument(
            "--separator", default=SEPARATOR, help="literal text between fields"
        )

    subparser = _add_layout_options(
        add_command("load-table", load_any, "path", "output_dir", "name")
    )
    subparser.add_argument(
        "--separator", default=SEPARATOR, help="literal text between fields"
    )

    subparser = _add_layout_options(add_command("create-table", define, "table"))
    subparser.add_argument(
        "--on-update", action="append", default=[], metavar="COLUMN=EXPRESSION"
    )

    add_command("add-columns", widen, "table").add_argument(
        "columns", nargs="+", metavar="NAME=TYPE"
    )
    add_command("register", register, "table", "name")

    subparser = add_command("update", update, "table")
    subparser.add_argument("assignments", nargs="+", metavar="COLUMN=EXPRESSION")
    subparser.add_argument("--where", default="true")
    subparser.add_argument(
        "--source",
        help="a stored table whose columns the expressions can use as matched.<column>",
    )
    subparser.add_argument(
        "--on",
        nargs="+",
        default=(),
        help="the columns to match the source on; by default the key",
    )

    subparser = add_command("import", import_with_headers, "path", "table")
    subparser.add_argument("--file-type", choices=FILE_TYPES, required=True)
    subparser.add_argument("--columns", nargs="+", required=True)
    subparser.add_argument(
        "--separator", default=SEPARATOR, help="a regular expression"
    )

    subparser = _add_policy_options(
        add_command("refresh", merge_trips, "data_dir", "output_dir")
    )
    subparser.add_argument(
        "--result", choices=("repair", "locations", "trips-by-day"), required=True
    )
    subparser.add_argument(
        "--delivery",
        required=True,
        help="a name that has been merged before is skipped",
    )

    _add_database_options(
        add_command("export", export, "data_dir", "output_dir")
    ).add_argument("--table", default="user_info")
    _add_database_options(add_command("export-table", export_any, "table", "target"))
    _add_database_options(add_command("copy-tables", copy, "output_dir")).add_argument(
        "tables", nargs="+"
    )

    subparser = add_command("sql", sql, "data_dir", "output_dir", "statement")
    subparser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    subparser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a stored table to offer",
    )

    subparser = _add_policy_options(
        add_command("stream", stream, "landing", "output_dir")
    )
    subparser.add_argument("--job", choices=STREAMS, required=True)
    subparser.add_argument(
        "--data-dir", help="where the starting accounts or riders are"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument("--separator", default=SEPARATOR)

    add_command("show", show, "table")

    query_parsers = add_command("run", run).add_subparsers(
        dest="query", required=True, metavar="query"
    )
    for name, query in QUERIES.items():
        _add_query_options(
            query_parsers.add_parser(
                name, help=summary(query), description=inspect.getdoc(query)
            ),
            query,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("spokeworks").setLevel(logging.INFO)
    args.action(build_session(), args)


def _add_query_options(parser: ArgumentParser, query: Callable) -> None:
    """Expose each of a query's scalar parameters as a CLI option with the same default."""
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    for name, parameter in inspect.signature(query).parameters.items():
        if name == "policy":
            _add_policy_options(parser)
        elif converter := _OPTION_TYPES.get(type(parameter.default)):
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _add_policy_options(parser: ArgumentParser) -> ArgumentParser:
    defaults = STANDARD_POLICY
    group = parser.add_argument_group("business rules")
    group.add_argument(
        "--evening",
        type=int,
        nargs=2,
        default=defaults.evening,
        metavar=("FIRST_HOUR", "LAST_HOUR"),
    )
    group.add_argument(
        "--bounds",
        type=int,
        nargs="*",
        default=defaults.tariff.bounds,
        help="tier bounds in minutes",
    )
    group.add_argument(
        "--prices",
        type=int,
        nargs="+",
        default=defaults.tariff.prices,
        help="one more than bounds",
    )
    group.add_argument(
        "--fee",
        type=Decimal,
        default=defaults.fee,
        help="taken at every update of a rider",
    )
    return parser


def _add_layout_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--columns", nargs="+", required=True)
    parser.add_argument(
        "--key", nargs="+", default=(), help="by default the first column"
    )
    return parser


def _add_database_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--url", required=True, help="the JDBC address")
    parser.add_argument(
        "--properties", help="a file of name=value lines, such as user and password"
    )
    parser.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )
    return parser


def _database_from_args(args: Namespace) -> Database:
    properties = (
        _parse_key_value_pairs(Path(args.properties).read_text().splitlines())
        if args.properties
        else {}
    )
    return Database(args.url, properties, args.connections)


def _policy_from_args(args: Namespace) -> Policy:
    return Policy(
        tuple(args.evening), Tariff(tuple(args.bounds), tuple(args.prices)), args.fee
    )


def _parse_key_value_pairs(entries: Iterable[str]) -> dict[str, str]:
    return dict(entry.split("=", 1) for entry in entries if entry.strip())
