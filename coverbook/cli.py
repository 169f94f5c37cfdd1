"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from coverbook.catalog import JOB_PACKAGES, Job, discover_all_jobs, discover_jobs
from coverbook.metrics.definitions import METRICS, list_metrics
from coverbook.quality.suite import ALL_CHECKS, find_check
from coverbook.session import build_session
from coverbook.settings import REPORTING_DAY
from coverbook.warehouse.build import check_raw_tables
from coverbook.warehouse.nodes import BuildContext
from coverbook.warehouse.run import ChecksFailed


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a command and return its exit code: 1 if a check fails in strict mode, 2 for an invalid request.

    If `jobs` is given, it replaces the default commands.
    """
    options = vars(_build_parser(jobs).parse_args(argv))
    if list_func := options.pop("listing", None):
        print("\n".join(list_func()))
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("coverbook").setLevel(logging.INFO)
    job, master, num_rows, save_to = (
        options.pop(name) for name in ("job", "master", "rows", "save_to")
    )
    try:
        result = job(
            SparkSession.getActiveSession() or build_session(master), **options
        )
    except (ChecksFailed, FileNotFoundError, ValueError) as error:
        print(f"coverbook: {error}", file=sys.stderr)
        return 1 if isinstance(error, ChecksFailed) else 2
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=40)
    return 0


def offenders(
    spark: SparkSession, input_dir: str, check: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the rows or values that fail a data quality check."""
    quality_check = find_check(check)
    return quality_check.offenders(
        check_raw_tables(BuildContext(spark, input_dir, today), [quality_check]).models
    )


def _list_jobs() -> list[str]:
    """List the available jobs."""
    return [
        f"{package:<15}{name:<36}{_get_docstring_summary(job)}"
        for package in JOB_PACKAGES
        for name, job in discover_jobs(package).items()
    ]


def _list_metrics() -> list[str]:
    """List the metrics with their available dimensions."""
    dimensions = list_metrics()
    return [
        f"{metric.name}: {metric.description}\n    {', '.join(dimensions[metric.name])}"
        for metric in METRICS
    ]


def _list_checks() -> list[str]:
    """List the data quality checks with their severity."""
    return [f"{check.severity:<7}{check.check_name}" for check in ALL_CHECKS]


def _build_parser(jobs: Mapping[str, Job] | None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coverbook", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    if jobs is None:
        jobs = {"offenders": offenders, **discover_all_jobs()}
        for name, list_func in {
            "jobs": _list_jobs,
            "metrics": _list_metrics,
            "checks": _list_checks,
        }.items():
            subparsers.add_parser(
                name, help=_get_docstring_summary(list_func)
            ).set_defaults(listing=list_func)
    for name, job in jobs.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is inspect.Parameter.empty
        kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_get_argparse_kwargs(parameter.annotation),
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--save-to",
        metavar="NEW_FOLDER",
        help="write the result as Parquet instead of showing it",
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for `add_argument`."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(annotation) is Sequence:
        return {"type": _parse_name_list, "metavar": "NAME,..."}
    if get_origin(annotation) is Mapping:
        return {"type": _members, "metavar": "NAME=VALUE,..."}
    return {"type": annotation}


def _parse_name_list(text: str) -> list[str]:
    return [name for name in text.split(",") if name]


def _members(text: str) -> dict[str, list[str]]:
    values_by_name = defaultdict(list)
    for pair in _parse_name_list(text):
        name, value = pair.split("=", 1)
        values_by_name[name].append(value)
    return values_by_name


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
