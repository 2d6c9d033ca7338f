"""Run any job from the command line: `python -m rowtide JOB DATA_DIR [options]`."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import jobs
from rowtide.functions.times import as_utc, utc_now
from rowtide.plans.models.history import BuildInProgress
from rowtide.plans.serving.sql import SqlError
from rowtide.runtime import build_session
from rowtide.shop import CAPTURED_TABLES, REFUNDS
from rowtide.sources.broker import StreamOptions
from rowtide.sources.csv_files import write_csv
from rowtide.specs import TableSpec


def utc_time(text: str) -> datetime:
    return utc_now() if text == "now" else as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def table(name: str) -> TableSpec:
    specs_by_name = {spec.name: spec for spec in (*CAPTURED_TABLES, REFUNDS)}
    if name not in specs_by_name:
        raise argparse.ArgumentTypeError(f"choose among {', '.join(specs_by_name)}")
    return specs_by_name[name]


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
    timedelta: seconds,
    TableSpec: table,
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each optional parameter of `function` that has a supported type."""
    for parameter in inspect.signature(function).parameters.values():
        param_type = parameter.annotation
        option_kwargs = {}
        if parameter.default is parameter.empty:
            continue
        if param_type is StreamOptions:
            _add_options(parser, StreamOptions)
        if get_origin(param_type) is Sequence:
            option_kwargs["nargs"] = "+"
        if get_origin(param_type) in (Sequence, UnionType):
            param_type = get_args(param_type)[0]
        if param_type is bool:
            option_kwargs["action"] = "store_true"
        elif param_type in _ARGUMENT_PARSERS:
            option_kwargs["type"] = _ARGUMENT_PARSERS[param_type]
        else:
            continue
        defaults = map(
            str, parameter.default if "nargs" in option_kwargs else [parameter.default]
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=argparse.SUPPRESS,
            help=f"default: {', '.join(defaults)}",
            **option_kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowtide", description="Change-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="Times are ISO text in UTC, or 'now'. Durations are in seconds.",
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        job_parser.add_argument(
            "--csv", help="export the whole result to this folder instead"
        )
        _add_options(job_parser, job)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, params = jobs()[args.job], vars(args)
    job_kwargs = {
        name: params[name]
        for name in inspect.signature(job).parameters
        if name in params
    }
    stream_kwargs = {
        f.name: params[f.name]
        for f in dataclasses.fields(StreamOptions)
        if f.name in params
    }
    if stream_kwargs:
        job_kwargs["options"] = StreamOptions(**stream_kwargs)
    return job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 1 on a SQL error, a build already in progress or a failed build test."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"rowtide {args.job}")
    try:
        result = run_job(spark, args)
    except (SqlError, BuildInProgress) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.csv:
        write_csv(result, f"{args.csv}/{args.job}.csv")
    else:
        result.show(args.show, truncate=60)
    if "build_status" in result.columns:
        return int(not result.filter(F.col("build_status") == "error").isEmpty())
    return 0
