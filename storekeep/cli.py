"""Command-line interface for running jobs. Each job's options are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from storekeep.plans.registry import JOBS, Jobs
from storekeep.session import build_session
from storekeep.sources.versioned import VersionedTable

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def _get_argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` options for a keyword-only parameter, based on its type and default."""
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = (
            member for member in get_args(arg_type) if member is not NoneType
        )
    arg_type = get_origin(arg_type) or arg_type
    if arg_type is bool:
        return {"action": "store_true"}
    options = (
        {"nargs": "*"}
        if arg_type is Sequence
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    # Dates are required: a fixed default suits the sample data, but a scheduled run would report on the wrong day.
    if parameter.default is parameter.empty or isinstance(parameter.default, date):
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="storekeep", description="Run one of these Spark jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument("--metastore", help="the Hive metastore's URIs")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argparse_options(parameter),
                )
            else:
                command.add_argument(parameter.name)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the whole result there as a new version",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="print that many rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job named in the arguments. Job exceptions propagate, so the process exits with a non-zero status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storekeep").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(
        f"storekeep {args.command}", args.master, args.metastore, settings=settings
    )
    job = jobs[args.command]
    result_df = job(
        spark,
        **{
            name: getattr(args, name)
            for name in list(inspect.signature(job).parameters)[1:]
        },
    )
    if args.save:
        result_df = VersionedTable(spark, args.save).publish(result_df)
    if args.show:
        result_df.show(args.show, truncate=False)
