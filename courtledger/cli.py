"""Command-line interface: load, transform, refresh, export and report."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import courtledger
from courtledger.plans.build import refresh
from courtledger.plans.defaults import built_in_calendar, built_in_corrections
from courtledger.plans.gate import strict_refresh
from courtledger.plans.league import League, Source
from courtledger.plans.loader import load, transform
from courtledger.plans.published import PublishedLeague
from courtledger.plans.resume import RefreshAttempt, retired_folders
from courtledger.plans.summaries import describe_tables
from courtledger.schemas import PUBLISHED_TABLES
from courtledger.session import build_session
from courtledger.sources.catalog import Database, NotStoredError
from courtledger.sources.jdbc import JdbcTarget, write_jdbc

Report = Callable[[SparkSession, Source], DataFrame]
REPORT_PACKAGES = ("analytics", "audits", "incremental", "models", "plans", "steps")


def reports() -> dict[str, Report]:
    """Discover public functions that require only ``spark`` and ``source`` and return a DataFrame, keyed by name."""
    registry = {}
    packages = (
        importlib.import_module(f"courtledger.{name}") for name in REPORT_PACKAGES
    )
    for module in chain(
        *(
            pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
            for package in packages
        )
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required_params = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required_params == ["spark", "source"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                registry[name] = function
    return dict(sorted(registry.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(courtledger.__name__).setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except NotStoredError as exc:
        raise SystemExit(str(exc)) from None


def _load(options: argparse.Namespace) -> None:
    _show(load(_build_league(options), _open_database(options)))


def _transform(options: argparse.Namespace) -> None:
    database = _stored(options)
    if options.input:
        league = _build_league(options)
        _show(transform(database, league.calendar, league.corrections))
    else:
        _show(
            transform(
                database,
                built_in_calendar(database.spark),
                built_in_corrections(database.spark),
            )
        )


def _refresh(options: argparse.Namespace) -> int:
    league = _build_league(options)
    database = _open_database(options)
    if options.strict:
        report_df = strict_refresh(league, database)
        _show(report_df)
        return 0 if report_df.first().published else 1
    if options.resume:
        _show(RefreshAttempt(league, database).run())
    else:
        refresh(league, database)
        _show(describe_tables(database, PUBLISHED_TABLES))
    return 0


def _export(options: argparse.Namespace) -> None:
    lines = (
        options.properties.read_text(encoding="utf-8").splitlines()
        if options.properties
        else []
    )
    target = JdbcTarget(
        options.url,
        dict(line.split("=", 1) for line in lines if line.strip()),
        options.connections,
    )
    database = _stored(options)
    for table in PUBLISHED_TABLES:
        write_jdbc(database.scan_table(table.name), target, table)


def _report(options: argparse.Namespace) -> None:
    registry = reports()
    if options.name not in registry:
        raise SystemExit(
            f"There is no report {options.name!r}; the command 'reports' lists them"
        )
    if not (options.input or options.database):
        raise SystemExit("A report needs --input, --database or both")
    report = registry[options.name]
    feeds = options.input and _build_league(options)
    league = PublishedLeague(_stored(options), feeds) if options.database else feeds
    report_kwargs = {
        name: getattr(options, name)
        for name in ("season", "seasons")
        if getattr(options, name)
    }
    if unknown := report_kwargs.keys() - inspect.signature(report).parameters.keys():
        raise SystemExit(f"The report {options.name!r} takes no --{min(unknown)}")
    result_df = report(build_session(), league, **report_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list_reports(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(report).splitlines()[0]}"
            for name, report in reports().items()
        )
    )


def _list_retired(options: argparse.Namespace) -> None:
    for folder in retired_folders(_stored(options)):
        print(folder)


def _build_league(options: argparse.Namespace) -> League:
    if options.csv:
        return League.from_files(
            build_session(), options.input, as_of_year=options.as_of_year
        )
    return League.landed(build_session(), options.input, options.as_of_year)


def _open_database(options: argparse.Namespace) -> Database:
    return Database(build_session(), options.database, options.location)


def _stored(options: argparse.Namespace) -> Database:
    return Database.open(build_session(), options.database, options.location)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _build_feed_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--input", required=required, help="the folder that holds the feeds"
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help="the feeds are delivered files, such as games.csv",
    )
    parser.add_argument(
        "--as-of-year",
        type=int,
        help="the year in which players count as active (default: this one)",
    )
    return parser


def _build_database_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--database", required=required, help="the database's name")
    parser.add_argument(
        "--location", help="its folder (default: one in Spark's warehouse)"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    feed_parser = _build_feed_parser(True)
    optional_feed_parser = _build_feed_parser(False)
    db_parser = _build_database_parser(True)
    parser = argparse.ArgumentParser(
        prog="courtledger", description=courtledger.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "load",
        _load,
        "clear a database and load the feeds into four text tables",
        feed_parser,
        db_parser,
    )
    add_command(
        "transform",
        _transform,
        "turn a loaded database into the six final tables",
        optional_feed_parser,
        db_parser,
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "rebuild, check and publish the six final tables",
        feed_parser,
        db_parser,
    )
    mode = refresh_parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any row breaks a constraint",
    )
    mode.add_argument(
        "--resume",
        action="store_true",
        help="record finished tables and reuse them after a stop",
    )
    export_parser = add_command(
        "export",
        _export,
        "copy the six final tables to a relational database",
        db_parser,
    )
    export_parser.add_argument("--url", required=True, help="the JDBC address")
    export_parser.add_argument(
        "--properties", type=Path, help="a file of name=value lines, such as the login"
    )
    export_parser.add_argument(
        "--connections", type=int, default=JdbcTarget.connections
    )
    add_command(
        "retired",
        _list_retired,
        "list the folders of earlier runs that a database no longer needs",
        db_parser,
    )
    report_parser = add_command(
        "report",
        _report,
        "run one report on feeds or a database",
        optional_feed_parser,
        _build_database_parser(False),
    )
    report_parser.add_argument("name")
    report_parser.add_argument("--season", help="the season to preview")
    report_parser.add_argument("--seasons", nargs="+", help="the seasons to rank")
    report_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    add_command("reports", _list_reports, "list the reports")
    return parser
