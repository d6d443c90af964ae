"""Command-line interface: run the two services, maintain their tables, or run a named query."""

import argparse
import inspect
import os
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from epitally.operators import offsets, repairs, targets
from epitally.plans.catalog import named_queries
from epitally.schemas import LEDGER_GROUP
from epitally.session import build_session
from epitally.sinks.installation import LAYOUTS, TableCatalog
from epitally.sinks.jdbc import Database
from epitally.sinks.views import PrintingTable
from epitally.sources.logs import KafkaLog, MessageLog, ParquetLog
from epitally.streaming import monitor, runtime, supply_upkeep
from epitally.streaming.report_service import start_report_service
from epitally.streaming.supply_service import start_supply_service

# Command-line arguments are visible to other users, so read the password from the environment.
PASSWORD_VARIABLE = "EPITALLY_JDBC_PASSWORD"

_KAFKA = "kafka://"
_LOG_HELP = f"a folder of Parquet files, or {_KAFKA}HOST:PORT[,...]/TOPIC"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _run_report_service(args: argparse.Namespace) -> None:
    catalog = _build_installation(args)
    tables = {targets.BY_NAME[role]: catalog.table(role) for role in args.targets}
    if args.rows:
        tables = {
            target: monitor.with_console_output(target, table, args.rows)
            for target, table in tables.items()
        }
    log = _open_message_log(catalog.spark, args, args.source)
    rejects = catalog.table("report_rejects")
    with start_report_service(
        log, tables, rejects, args.restart_dir, args.refresh, args.strict
    ) as job:
        job.wait()


def _run_supply_service(args: argparse.Namespace) -> None:
    catalog = _build_installation(args)
    with start_supply_service(
        _open_message_log(catalog.spark, args, args.source),
        args.group,
        (
            PrintingTable(catalog.table("ledger"), args.rows)
            if args.rows
            else catalog.table("ledger")
        ),
        catalog.table("offsets"),
        catalog.table("supply_rejects"),
        args.restart_dir,
        args.refresh,
        args.missing,
        args.strict,
    ) as job:
        job.wait()


def _rewind_ledger(args: argparse.Namespace) -> None:
    catalog = _build_installation(args)
    log = _open_message_log(catalog.spark, args, args.source)
    tables = map(catalog.table, ("ledger", "offsets"))
    supply_upkeep.rewind_ledger(log, args.group, args.to, *tables, args.restart_dir)


def _redrive(args: argparse.Namespace) -> None:
    tables = map(
        _build_installation(args).table, ("supply_rejects", "ledger", "redriven")
    )
    corrections = {**repairs.CATEGORY_CORRECTIONS, **dict(args.correction)}
    supply_upkeep.redrive(*tables, args.restart_dir, corrections)


def _run_monitor(args: argparse.Namespace) -> None:
    spark = build_session("epitally monitor")
    reports = _open_message_log(spark, args, args.reports)
    supplies = _open_message_log(spark, args, args.supplies)
    with monitor.start_console_monitor(
        reports, supplies, args.restart_dir, args.refresh, args.rows
    ) as job:
        job.wait()


def _create_tables(args: argparse.Namespace) -> None:
    catalog = _build_installation(args)
    if not isinstance(catalog.home, Database):
        raise SystemExit("tables in a folder are made by their first write")
    for role in args.roles:
        catalog.stored(role).create()


def _list_expired(args: argparse.Namespace) -> None:
    catalog = _build_installation(args)
    if isinstance(catalog.home, Database):
        raise SystemExit("tables in a database have no folders")
    for role in LAYOUTS:
        for folder in catalog.stored(role).expired_folders():
            print(folder)


def _show_table(args: argparse.Namespace) -> None:
    table = _build_installation(args).stored(args.role)
    table.read().orderBy(*table.keys).show(args.rows, truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    result = named_queries()[args.name](
        build_session(f"epitally {args.name}"), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_message_log(
    spark: SparkSession, args: argparse.Namespace, address: str
) -> MessageLog:
    options = dict(args.source_option)
    if not address.startswith(_KAFKA):
        return ParquetLog(spark, address, options)
    servers, _, topic = address.removeprefix(_KAFKA).partition("/")
    return KafkaLog(spark, servers, topic, options)


def _build_installation(args: argparse.Namespace) -> TableCatalog:
    location = args.tables
    options = dict(args.jdbc_option)
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    if location.startswith("jdbc:"):
        location = Database(location, options, args.connections, args.key_length)
    column_names = defaultdict(dict)
    read_splits = defaultdict(list)
    for column, physical_name in args.column:
        role, _, name = column.partition(".")
        column_names[role][name] = physical_name
    for role, predicate in args.read_split:
        read_splits[role].append(predicate)
    spark = build_session(f"epitally {args.command}")
    return TableCatalog(spark, location, dict(args.table), column_names, read_splits)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="a folder, or a JDBC address")
    _add_key_value_argument(
        parser,
        "--table",
        "ROLE=NAME",
        f"a table's own name; roles: {', '.join(LAYOUTS)}",
    )
    _add_key_value_argument(
        parser, "--column", "ROLE.COLUMN=NAME", "a table's own name for a column"
    )
    _add_key_value_argument(
        parser,
        "--jdbc-option",
        "NAME=VALUE",
        f"for the password, set {PASSWORD_VARIABLE}",
    )
    _add_key_value_argument(
        parser,
        "--read-split",
        "ROLE=SQL",
        "conditions that divide a table among read tasks",
    )
    parser.add_argument(
        "--connections", type=int, default=Database.connections, help="write tasks"
    )
    parser.add_argument(
        "--key-length", type=int, default=Database.key_length, help="of a text key"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")

    def add_command(
        name, handler, summary, *, tables=False, logs=(), refresh=None, rows=None
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for log in logs:
            subparser.add_argument(log, help=_LOG_HELP)
        if logs:
            _add_key_value_argument(
                subparser, "--source-option", "NAME=VALUE", "passed to Spark's source"
            )
        if tables:
            _add_table_arguments(subparser)
        if refresh:
            subparser.add_argument(
                "--restart-dir", required=True, help="keeps progress and state"
            )
            subparser.add_argument(
                "--refresh", default=refresh, help=f"an interval, or {runtime.DRAIN}"
            )
        if rows is not None:
            subparser.add_argument(
                "--rows", type=int, default=rows, help="how many rows to print"
            )
        return subparser

    def add_service_command(name, handler, summary, refresh):
        subparser = add_command(
            name,
            handler,
            summary,
            tables=True,
            logs=["source"],
            refresh=refresh,
            rows=0,
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a bad message"
        )
        return subparser

    def add_maintenance_command(name, handler, summary, logs=()):
        subparser = add_command(name, handler, summary, tables=True, logs=logs)
        subparser.add_argument(
            "--restart-dir", required=True, help="that of the stopped supply service"
        )
        return subparser

    subparser = add_service_command(
        "reports",
        _run_report_service,
        "serve case reports",
        runtime.AS_FAST_AS_POSSIBLE,
    )
    dashboard_targets = [target.name for target in targets.DASHBOARD]
    subparser.add_argument(
        "--targets", nargs="+", choices=targets.BY_NAME, default=dashboard_targets
    )

    subparser = add_service_command(
        "supplies",
        _run_supply_service,
        "keep the supply ledger",
        runtime.EVERY_FIVE_SECONDS,
    )
    subparser.add_argument("--group", default=LEDGER_GROUP, help="the consumer group")
    subparser.add_argument(
        "--missing",
        choices=[offsets.LATEST, offsets.EARLIEST],
        default=offsets.LATEST,
        help="where a partition without a stored offset starts",
    )

    subparser = add_maintenance_command(
        "rewind",
        _rewind_ledger,
        "move the ledger and its offsets back",
        logs=["source"],
    )
    subparser.add_argument("--group", default=LEDGER_GROUP, help="the consumer group")
    subparser.add_argument(
        "--to",
        type=_parse_timestamp,
        required=True,
        help="an ISO time, by default in UTC",
    )

    subparser = add_maintenance_command(
        "redrive", _redrive, "repair and book rejected movements"
    )
    _add_key_value_argument(
        subparser, "--correction", "WRONG=RIGHT", "a further label for a category"
    )

    feeds = ["reports", "supplies"]
    refresh_interval = runtime.EVERY_FIVE_SECONDS
    add_command(
        "monitor",
        _run_monitor,
        "watch both feeds",
        logs=feeds,
        refresh=refresh_interval,
        rows=20,
    )

    subparser = add_command(
        "create-tables", _create_tables, "create tables in a database", tables=True
    )
    subparser.add_argument("roles", nargs="+", choices=LAYOUTS)

    add_command(
        "expired", _list_expired, "list the folders that no table needs", tables=True
    )

    subparser = add_command(
        "show", _show_table, "print a serving table", tables=True, rows=20
    )
    subparser.add_argument("role", choices=LAYOUTS)

    subparser = add_command(
        "query", _run_query, "run a named query over a capture", rows=20
    )
    subparser.add_argument("name", choices=named_queries(), metavar="NAME")
    subparser.add_argument("data_dir", help="the capture's folder")
    subparser.add_argument("--output", help="a new folder for the result as Parquet")

    add_command("list", _list_queries, "list the named queries")
    return parser
