"""Catalog of jobs that can be run by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("rosterlink.plans", "rosterlink.learning", "rosterlink.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function with the signature ``(spark, data_dir, ...)`` as a job."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job packages and return all registered jobs, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
    return dict(sorted(_jobs.items()))
