"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("downrange.plans", "downrange.streaming", "downrange.models")
_job_registry: dict[str, Callable[..., DataFrame]] = {}

Job = TypeVar("Job", bound=Callable[..., DataFrame])


def job(function: Job) -> Job:
    """Register a function taking ``(spark, folder)`` as a CLI job under its function name."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(
        sorted(_job_registry.items(), key=lambda item: (item[1].__module__, item[0]))
    )
