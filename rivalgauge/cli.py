"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from rivalgauge.jobs import Job, discover_jobs
from rivalgauge.periods import MonthRange
from rivalgauge.plans.fetching import fetch_over_http, traffic_fetch_run
from rivalgauge.session import CLEAN_CHECKPOINTS_SETTING, local_session
from rivalgauge.sources.folders import Folder
from rivalgauge.sources.traffic_service import Service, service_from_file

_ARG_PARSERS = {
    date: date.fromisoformat,
    MonthRange: MonthRange.parse,
    Service: service_from_file,
}
_HELP = {
    "inputs": "the folder that holds each input table as <name>.parquet",
    "service": 'a JSON file of the form {"urls": {endpoint: template}, "key_file": path}',
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser's subcommands, options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="rivalgauge", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    jobs = jobs or discover_jobs() | {
        job.__name__: job for job in (fetch_over_http, traffic_fetch_run)
    }
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                arg_type = _ARG_PARSERS.get(parameter.annotation, str)
                subparser.add_argument(
                    parameter.name, type=arg_type, help=_HELP.get(parameter.name)
                )
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as a Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        subparser.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    options = {
        "default": parameter.default,
        "help": _HELP.get(parameter.name, "default: %(default)s"),
    }
    if param_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) is Sequence:
        return options | {"nargs": "+"}
    return options | {"type": _ARG_PARSERS.get(param_type, param_type)}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows, cores = (
        options.pop(name) for name in ("job", "save", "show", "local")
    )
    if cores is None:
        builder = SparkSession.builder.config(CLEAN_CHECKPOINTS_SETTING, "true")
        spark = builder.appName(f"rivalgauge {job.__name__}").getOrCreate()
    else:
        spark = local_session(cores)
    result_df = job(spark, **options)
    if output_path is not None:
        result_df = Folder(spark, output_path).write_table(result_df)
    result_df.show(num_rows, truncate=40)
