"""Run a job from the command line. Required job parameters become positional arguments; the rest become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import MappingProxyType
from typing import Any

from tallymill.jobs import all_jobs, file_jobs
from tallymill.session import build_session

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    type(None): str,
    **dict.fromkeys((bool, tuple, MappingProxyType), json.loads),
}
# Required on the CLI: otherwise each run writes to a new directory, so reruns never overwrite and streams never resume.
_OUTPUT_PARAMETERS = ("output_dir", "target")


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and any whose default is a function."""
    parameters = list(inspect.signature(job).parameters.values())[1:]
    return [
        parameter
        for parameter in parameters
        if not inspect.isfunction(parameter.default)
    ]


def _is_dataframe_parameter(parameter: inspect.Parameter) -> bool:
    return parameter.annotation.startswith("DataFrame")


def _get_help_text(parameter: inspect.Parameter) -> str:
    if parameter.name in _OUTPUT_PARAMETERS:
        return "folder to write to; use the same one for reruns"
    return (
        "path of a Parquet table"
        if _is_dataframe_parameter(parameter)
        else "default: %(default)s"
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    is_list = isinstance(parameter.default, tuple)
    value_type = type(parameter.default[0] if is_list else parameter.default)
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if is_list else None,
        default=parameter.default,
        required=parameter.name in _OUTPUT_PARAMETERS,
        help=_get_help_text(parameter),
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all analytics jobs."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs() | file_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in the arguments, and show or save its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(f"tallymill {args.job.__name__}")

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        value = getattr(args, parameter.name)
        return (
            spark.read.parquet(value)
            if value and _is_dataframe_parameter(parameter)
            else value
        )

    result = args.job(
        spark,
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in _get_cli_parameters(args.job)
        },
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=60)
