"""Run one job and show the first rows of its result."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame

from millrace import plans, streaming
from millrace.session import build_session
from millrace.sinks.exports import export_parquet
from millrace.sources.csv_input import CsvInput
from millrace.sources.rest import Service

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

# argparse settings by parameter type. Parameters of other types can only be set from Python.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    CsvInput: {"metavar": "PATH"},
    Service: {"type": Service, "metavar": "URL"},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dt.datetime: {"type": dt.datetime.fromisoformat, "metavar": "TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[dt.datetime]: {
        "type": dt.datetime.fromisoformat,
        "nargs": "+",
        "metavar": "TIME",
    },
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported parameter."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, param_type in _get_job_parameters(job):
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **_OPTION_TYPES[param_type],
            )
        if any(param_type is CsvInput for _, param_type in _get_job_parameters(job)):
            subparser.add_argument("--delimiter", default=",", help="of the CSV input")
            subparser.add_argument(
                "--encoding", default="utf-8", help="of the CSV input"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    job, job_kwargs = jobs[args.job], {}
    for parameter, param_type in _get_job_parameters(job):
        value = getattr(args, parameter.name)
        if param_type is CsvInput and value is not None:
            value = CsvInput(value, args.delimiter, args.encoding)
        job_kwargs[parameter.name] = value
    result_df = job(build_session(), **job_kwargs)
    if args.save:
        result_df = export_parquet(result_df, args.save).read()
    result_df.show(args.show, truncate=40)


def _get_job_parameters(job: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    for parameter in inspect.signature(job).parameters.values():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType) and parameter.default is None:
            param_type = get_args(param_type)[0]
        if param_type in _OPTION_TYPES:
            yield parameter, param_type
