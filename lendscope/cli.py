"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendscope.errors import DataQualityError, MissingColumnsError
from lendscope.jobs import (
    audits,
    deposits,
    engagement,
    ingestion,
    learning,
    maintenance,
    nightly,
    positions,
    reports,
    risk,
)
from lendscope.session import build_session
from lendscope.streaming import account_state, balances, events

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    reports,
    ingestion,
    maintenance,
    nightly,
    audits,
    positions,
    risk,
    deposits,
    engagement,
    learning,
    account_state,
    balances,
    events,
)
_ARG_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark, data_dir``, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lendscope", description="Lending market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="store the result as new Parquet files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    try:
        result = job(build_session(f"lendscope {job.__name__}"), **options)
    except (DataQualityError, MissingColumnsError) as error:
        raise SystemExit(f"{job.__name__} stopped: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        command.add_argument(flag, action="store_true")
    elif arg_type in _ARG_PARSERS:
        is_list = typing.get_origin(parameter.annotation) is Sequence
        defaults = parameter.default if is_list else [parameter.default]
        command.add_argument(
            flag,
            type=_ARG_PARSERS[arg_type],
            nargs="*" if is_list else None,
            default=parameter.default,
            help=(
                None
                if parameter.default is None
                else f"default: {' '.join(map(str, defaults))}"
            ),
        )
