"""Registry of built-in jobs: functions that take a SparkSession and a directory of tables and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "extract",
    "exports",
    "migration",
    "storage",
    "workload",
    "locks",
    "metrics",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all ``JOB_PACKAGES``, keyed by name, in definition order."""
    return discover_jobs(
        *(import_module(f"tablewarden.{package}.jobs") for package in JOB_PACKAGES)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
