"""The arguments of each command."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date
from pathlib import Path

from weekmart.cli import commands
from weekmart.queries.catalog import all_queries

_DATES_HELP = "may use :ds, :week_start and :week_end, written with $ for a database"
_ROOT_HELP = "folder of the warehouse's tables"
_DATABASE_HELP = "TOML file with a JDBC url and properties"


def build_parser() -> ArgumentParser:
    """A parser whose result names the function to run as ``command``."""
    parser = ArgumentParser(
        prog="weekmart", description="Weekly jobs and reports on learners' attempts."
    )
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    add(commands.cycle, _warehouse, _run_date, _answers)

    report = add(commands.report, _warehouse, _run_date, _answers)
    report.add_argument(
        "--gated", action="store_true", help="export only if both tables hold the week"
    )

    backfill = add(commands.backfill, _warehouse, _answers)
    backfill.add_argument(
        "first", type=date.fromisoformat, help="a day of the first week"
    )
    backfill.add_argument(
        "last", type=date.fromisoformat, help="a day of the last week"
    )

    marts = add(commands.marts, _warehouse, _run_date)
    marts.add_argument(
        "--until",
        type=date.fromisoformat,
        help="also run every seventh day up to this one",
    )

    sql = add(commands.sql, _warehouse_or_database, _run_date)
    sql.add_argument(
        "script", help=f"statements, or the path of a .sql file; {_DATES_HELP}"
    )

    gate = add(commands.gate, _warehouse_or_database, _run_date)
    gate.add_argument("probes", nargs="*", help=f"queries; {_DATES_HELP}")

    add(commands.export, _warehouse, _table)
    add(commands.reconcile, _warehouse)

    update = add(commands.update, _warehouse, _run_date, _table, _condition)
    update.add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "VALUE"),
        help="a new value, in SQL",
    )

    add(commands.delete, _warehouse, _run_date, _table, _condition)

    change = add(commands.change, _warehouse, _run_date, _table)
    change.add_argument("changes", type=Path, help="TOML file of deletes and updates")

    compact = add(commands.compact, _warehouse, _table)
    compact.add_argument(
        "--file-rows", type=int, default=5_000_000, help="the most rows in one file"
    )

    extract = add(commands.extract, _warehouse, _run_date, _database)
    extract.add_argument(
        "query",
        help="in the database's dialect; may use $ds, $week_start and $week_end",
    )
    extract.add_argument(
        "--into", required=True, help="the name under which the result is stored"
    )
    extract.add_argument(
        "--split-column",
        required=True,
        help="number, date or time by which to divide the read",
    )

    raw_week = add(
        commands.publish, _warehouse, _run_date, _database
    ).add_mutually_exclusive_group()
    raw_week.add_argument(
        "--raw",
        action="store_true",
        help="also replace the raw week with the stored one",
    )
    raw_week.add_argument(
        "--delivery",
        help="also replace the raw week with the staged records in this Parquet",
    )

    refresh = add(commands.refresh, _warehouse, _trigger)
    refresh.add_argument("deliveries", help="the landing folder")

    stream = add(commands.stream, _warehouse, _trigger)
    stream.add_argument("table", choices=sorted(commands.STREAMING_TABLES))
    stream.add_argument("dataset", help="folder whose raw_stats only ever gains files")
    stream.add_argument(
        "--batch-bytes",
        default=str(100 << 30),
        help="the most bytes of files in one batch",
    )

    restate = add(commands.restate, _warehouse)
    restate.add_argument("corrections", help="Parquet file or folder")

    expire = add(commands.expire, _warehouse)
    expire.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first date to keep",
    )

    purge = add(commands.purge, _warehouse)
    purge.add_argument(
        "--active-since",
        required=True,
        type=date.fromisoformat,
        help="the first week that counts",
    )

    query = add(commands.query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("dataset", help="dataset folder or warehouse root")
    query.add_argument(
        "dates",
        nargs="*",
        type=_named_date,
        help="the query's dates, such as ds=2024-01-14",
    )
    query.add_argument(
        "--csv", help="write the whole result here instead of showing its start"
    )
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help=_ROOT_HELP)
    _add_common_warehouse_args(parser)


def _warehouse_or_database(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--root", help=_ROOT_HELP)
    target.add_argument("--database", type=Path, help=_DATABASE_HELP)
    _add_common_warehouse_args(parser)


def _add_common_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default="weekmart", help="its database in the catalog"
    )
    parser.add_argument("--export-root", help="folder for reports (default: the root)")
    parser.add_argument(
        "--marts", type=Path, help="TOML file of marts (default: the standard ones)"
    )
    parser.add_argument(
        "--attach",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="more Parquet for SQL",
    )


def _run_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ds", required=True, type=date.fromisoformat, help="run date, yyyy-mm-dd"
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="raw_stats, agg_stats or the name of a mart")


def _condition(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--where",
        required=True,
        help="SQL condition; may use :ds, :week_start and :week_end",
    )


def _answers(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service", type=Path, help="TOML file with the service's url and parameters"
    )
    source.add_argument(
        "--recorded", help="dataset folder with api_fetches and api_payloads"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="the most requests to the service at once",
    )


def _database(parser: ArgumentParser) -> None:
    parser.add_argument("--database", required=True, type=Path, help=_DATABASE_HELP)


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running with a batch this often, such as '5 minutes'"
    )


def _named_date(text: str) -> tuple[str, date]:
    name, _, value = text.partition("=")
    return name, date.fromisoformat(value)
