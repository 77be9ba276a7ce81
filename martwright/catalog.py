"""Discover the jobs that run on a directory of source tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "plans",
    "models",
    "quality",
    "dashboard",
    "incremental",
    "streaming",
    "analytics",
    "identity",
    "baskets",
    "learning",
)


def discover_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's `jobs` module, keyed by name.

    Each job takes a session and a data directory and returns a DataFrame.
    """
    module = import_module(f"martwright.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
