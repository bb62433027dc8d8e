"""Run the jobs and named queries from a shell, a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobquarry.jobs.daily import run_daily
from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ingest import ingest_crawl, recover_log
from jobquarry.jobs.site import refresh_site
from jobquarry.plans.catalog import QUERIES
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import RunContext
from jobquarry.session import get_session
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.streaming.inbox import read_inbox
from jobquarry.streaming.landing import stream_sightings


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest pages for the configured searches, refresh the site and print the path to serve."""
    data = Inputs(spark, args.data)
    release = run_daily(
        data.pages,
        data.searches,
        StoragePaths.under(args.root),
        args.now,
        data.ideals,
        data.stop_words,
        args.settings,
        dt.timedelta(minutes=args.retry_minutes),
        _load_redirects(data, args),
    )
    print(release.pages)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive crawled pages and append their sightings to the log."""
    pages = Inputs(spark, args.data).pages
    appended = ingest_crawl(pages, StoragePaths.under(args.root), args.settings)
    print(f"{appended.count()} sightings appended")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyse a JSON-lines log, publish trends and region pages and print the path to serve."""
    data = Inputs(spark, args.data)
    refresh_args = (
        data.ideals,
        data.stop_words,
        args.settings,
        _load_redirects(data, args),
    )
    print(refresh_site(spark, args.log, args.site, args.now, *refresh_args).pages)


def _load_redirects(data: Inputs, args: argparse.Namespace) -> DataFrame | None:
    return data.table("link_redirects") if args.final_urls else None


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild sightings from the page archive and backfill those missing from the log."""
    appended = recover_log(spark, StoragePaths.under(args.root), args.settings)
    print(f"{appended.count()} sightings appended")


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new raw lines from an inbox directory into the log."""
    lines = read_inbox(spark, args.inbox, "log_lines", args.files_per_batch)
    stream_sightings(lines, StoragePaths.under(args.root))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or save the full result."""
    context = RunContext(args.now, args.history_days, args.settings, args.root)
    result = QUERIES[args.name](spark, args.data, context)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _settings(path: str) -> Settings:
    try:
        return Settings(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_PATH_OPTIONS = {
    "data": "folder of the input tables",
    "root": "folder under which the archive, the log and the site are kept",
    "log": "folder of the JSON-lines log",
    "site": "folder of the site's releases",
    "inbox": "folder in which Parquet files of raw lines arrive",
}

_COMMANDS = {
    "daily": (_run_daily, ("data", "root")),
    "ingest": (_run_ingest, ("data", "root")),
    "refresh": (_run_refresh, ("data", "log", "site")),
    "recover": (_run_recover, ("root",)),
    "land": (_run_land, ("inbox", "root")),
    "query": (_run_query, ("data",)),
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, such as local[8]; not for spark-submit"
    )
    common_parser.add_argument(
        "--settings",
        type=_settings,
        default=DEFAULTS,
        help="JSON file with fields of Settings",
    )
    common_parser.add_argument(
        "--now",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(),
        help="the time of the run, such as 2024-01-30T12:00; by default the clock's",
    )

    parser = argparse.ArgumentParser(prog="jobquarry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    commands = {}
    for name, (action, path_options) in _COMMANDS.items():
        commands[name] = subparsers.add_parser(
            name, parents=[common_parser], help=action.__doc__
        )
        commands[name].set_defaults(action=action)
        for option in path_options:
            commands[name].add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )

    commands["daily"].add_argument(
        "--retry-minutes",
        type=float,
        default=60,
        help="pause before a failed stage's one retry",
    )
    for name in ("daily", "refresh"):
        commands[name].add_argument(
            "--final-urls",
            action="store_true",
            help="link to where the board's links redirect",
        )
    commands["land"].add_argument(
        "--files-per-batch", type=int, help="most files in one batch"
    )
    query_parser = commands["query"]
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("--save", help="new folder for the result, as Parquet")
    query_parser.add_argument(
        "--root", help="folder in which to keep what the query stores"
    )
    query_parser.add_argument(
        "--history-days",
        type=int,
        default=RunContext.history_days,
        help="days that history reports cover",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobquarry").setLevel(logging.INFO)
    args.action(get_session(args.master), args)
