"""Command-line interface. Each job is a subcommand with options derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from revisit.plans.catalog import JOBS
from revisit.schema import InputError
from revisit.session import build_session
from revisit.sources.tables import write_table

Jobs = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _get_argument_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if the CLI does not support the type."""
    if get_origin(annotation) is UnionType:
        [annotation] = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"type": _PARSERS[get_args(annotation)[0]], "nargs": "+"}
    return {"type": _PARSERS[annotation]} if annotation in _PARSERS else None


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _is_dataclass_parameter(parameter: inspect.Parameter) -> bool:
    """Check by name whether a parameter is a dataclass of training settings, whose fields become CLI options."""
    return parameter.name.endswith("params")


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if kwargs := _get_argument_kwargs(annotation):
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revisit", description="Repurchase features and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif _is_dataclass_parameter(parameter):
                for field, annotation in get_type_hints(parameter.annotation).items():
                    _add_option(
                        subparser, field, annotation, getattr(parameter.default, field)
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result",
            help="write the job's result to this new Parquet table instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job. The master and other Spark settings come from ``spark-submit``."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revisit").setLevel(logging.INFO)

    job, job_kwargs = jobs[options["job"]], {}
    for parameter in _get_job_parameters(job):
        if _is_dataclass_parameter(parameter):
            fields = dataclasses.fields(parameter.default)
            job_kwargs[parameter.name] = parameter.annotation(
                **{field.name: options[field.name] for field in fields}
            )
        elif parameter.name in options:
            job_kwargs[parameter.name] = options[parameter.name]
    try:
        result_df = job(build_session(), **job_kwargs)
    except InputError as error:
        parser.exit(2, f"revisit: {error}\n")
    if options["result"]:
        write_table(result_df, options["result"])
    else:
        result_df.show()
