"""Job discovery. A job is a public function in a `jobs` module that takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "warehouse",
    "sources",
    "plans",
    "metrics",
    "quality",
    "reconciliation",
    "reports",
    "incremental",
    "streaming",
    "sketches",
    "linkage",
    "learning",
)

Job = Callable[..., DataFrame]


def discover_jobs(package: str) -> dict[str, Job]:
    module = import_module(f"coverbook.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in discover_jobs(package).items()
    }
