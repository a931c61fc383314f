"""Command-line interface. Options are derived from each job's or query's function signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tillstream import catalog
from tillstream.session import build_session
from tillstream.sources.feeds import CSV_FEEDS, Feed
from tillstream.streaming.console import watch_output
from tillstream.streaming.job import RunMode, Source, StreamJob

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``90s``, ``5m``, ``1h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 90s, 5m or 1h"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def feed(name: str) -> Feed:
    feeds = {feed.name: feed for feed in CSV_FEEDS}
    if name not in feeds:
        raise argparse.ArgumentTypeError(f"{name!r} is not one of {', '.join(feeds)}")
    return feeds[name]


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    Source: {},
    Sequence[str]: {"nargs": "*"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    timedelta: {"type": duration},
    timedelta | None: {"type": duration},
    Feed: {"type": feed},
    RunMode: {"type": RunMode, "choices": list(RunMode)},
}


def build_parser(
    queries: Mapping[str, Callable], jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstream", description="Event analytics for a shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    if jobs:
        job_parser = subparsers.add_parser(
            "job", help="run a restartable streaming job"
        )
        job_subparsers = job_parser.add_subparsers(required=True, metavar="JOB")
        for name, function in sorted(jobs.items()):
            _add_options(
                _add_command(job_subparsers, name, function, _run_job), StreamJob
            )
        _add_command(
            subparsers, "watch", watch_output, partial(_call_with_options, watch_output)
        )

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in sorted(queries.items()):
        command = _add_command(query_subparsers, name, function, _run_query)
        command.add_argument("--output-dir", help="write the result to this new folder")
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (
        parser or build_parser(catalog.discover_queries(), catalog.discover_jobs())
    ).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _call_with_options(args.function, _call_with_options(StreamJob, spark, args), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = _call_with_options(args.function, spark, args)
    if args.output_dir:
        result_df.write.parquet(args.output_dir)
    else:
        result_df.show(truncate=False)


def _add_command(subparsers, name: str, function: Callable, action: Callable):
    description = inspect.getdoc(function).replace("``", "'")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function, action=action)
    _add_options(command, function)
    return command


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_option_parameters(function):
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        flag = "--" + parameter.name.replace("_", "-")
        command.add_argument(
            flag, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        )


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the Spark session or the job."""
    return list(inspect.signature(function).parameters.values())[1:]


def _call_with_options(function: Callable, first: object, args: argparse.Namespace):
    options = {
        option.name: getattr(args, option.name)
        for option in _get_option_parameters(function)
    }
    return function(first, **options)
