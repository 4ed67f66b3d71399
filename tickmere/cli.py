"""Command-line interface for listing and running jobs, updating a lake and querying it with SQL."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickmere import jobs
from tickmere.functions.dates import INTERVALS, parse_date_argument
from tickmere.lake.layout import Lake
from tickmere.lake.standing import FILES_PER_BATCH, load_landed_files
from tickmere.lake.update import resume, update
from tickmere.runs import DEFAULT_RUN_INTERVAL
from tickmere.session import build_session
from tickmere.sources.calls import WHOLE_UNIVERSE


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickmere").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickmere", description="A market-data lake on Spark."
    )
    parser.set_defaults(database=None)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="a name that 'list' shows"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="read NAME.parquet in this folder"
    )
    source_group.add_argument(
        "--lake", metavar="ROOT", help="read the tables of this lake"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )

    update_parser = add_command("update", _update_lake)
    update_parser.add_argument(
        "--start-date",
        type=_validate_date,
        metavar="M/D/YYYY",
        help="first day of prices (default: today)",
    )
    update_parser.add_argument(
        "--end-date",
        type=_validate_date,
        metavar="M/D/YYYY",
        help="last day of prices (default: today)",
    )
    update_parser.add_argument(
        "--interval", choices=INTERVALS, default=DEFAULT_RUN_INTERVAL
    )
    update_parser.add_argument(
        "--start-over", action="store_true", help="let nothing older stay visible"
    )
    update_parser.add_argument(
        "--tickers",
        nargs="+",
        default=WHOLE_UNIVERSE,
        help="fetch only these (default: all)",
    )

    resume_parser = add_command("resume", _resume_run)

    load_parser = add_command("load", _load_landed_files)
    load_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep looking for new files at this interval",
    )
    load_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        metavar="N",
        help="for each folder",
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")

    for subparser in (
        update_parser,
        resume_parser,
        load_parser,
        sql_parser,
        add_command("superseded", _list_superseded),
    ):
        subparser.add_argument("--lake", required=True, metavar="ROOT")
    for subparser in (update_parser, resume_parser):
        subparser.add_argument(
            "--vendor",
            required=True,
            metavar="MODULE:NAME",
            help="where your LiveVendor is defined",
        )
        subparser.add_argument(
            "--database",
            help="also keep the tables and views in this database of the catalog",
        )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def _validate_date(text: str) -> str:
    try:
        parse_date_argument(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return text


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _list_jobs(arguments: argparse.Namespace) -> None:
    """Show every job with its purpose."""
    for name in jobs.__all__:
        print(f"{name:30} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job."""
    spark = build_session()
    source = arguments.tables or _open_existing_lake(arguments)
    _write_or_show(
        getattr(jobs, arguments.job)(spark, source, **dict(arguments.set)),
        arguments.result,
    )


def _update_lake(arguments: argparse.Namespace) -> None:
    """Collect, land and load one run."""
    vendor = pkgutil.resolve_name(arguments.vendor)
    date_range = arguments.start_date, arguments.end_date
    update(
        _open_lake(arguments),
        vendor,
        *date_range,
        arguments.interval,
        arguments.start_over,
        arguments.tickers,
    )


def _resume_run(arguments: argparse.Namespace) -> None:
    """Finish a run that was stopped."""
    if not resume(_open_lake(arguments), pkgutil.resolve_name(arguments.vendor)):
        print("no run was stopped")


def _load_landed_files(arguments: argparse.Namespace) -> None:
    """Load the files that others have put into the landing folders."""
    trigger_interval = (
        f"{round(arguments.every * 1000)} milliseconds" if arguments.every else None
    )
    load_landed_files(
        _open_existing_lake(arguments),
        every=trigger_interval,
        files_per_batch=arguments.files_per_batch,
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    """Query a lake's raw tables and views."""
    lake = _open_existing_lake(arguments)
    lake.publish()
    _write_or_show(lake.spark.sql(arguments.statement), arguments.result)


def _list_superseded(arguments: argparse.Namespace) -> None:
    """List the folders that a lake no longer reads."""
    for folder in _open_existing_lake(arguments).superseded_folders():
        print(folder)


def _open_lake(arguments: argparse.Namespace) -> Lake:
    return Lake(build_session(), arguments.lake, arguments.database)


def _open_existing_lake(arguments: argparse.Namespace) -> Lake:
    lake = _open_lake(arguments)
    if not lake.exists():
        raise SystemExit(f"there is no lake at {lake.root}")
    return lake


def _write_or_show(result: DataFrame, out_dir: str | None) -> None:
    if out_dir:
        result.write.parquet(out_dir)
    else:
        result.show(truncate=40)
