"""Registry of jobs by name. A job is a function that takes a Spark session and an input folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ourives.identity import jobs as identity
from ourives.incremental import jobs as incremental
from ourives.ingest import jobs as ingest
from ourives.models import jobs as models
from ourives.plans import jobs as plans
from ourives.quality import jobs as quality
from ourives.reports import jobs as reports
from ourives.streaming import jobs as streaming


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_jobs_with_parameter(parameter: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for name, job in JOBS.items()
        if parameter in inspect.signature(job).parameters
    }


JOBS = _discover_jobs(
    ingest, plans, incremental, streaming, quality, reports, identity, models
)
# Jobs that accept either a lake or a folder as input.
LAKE_JOBS = _get_jobs_with_parameter("source")
# Jobs that can write their tables to a given lake.
STORING_JOBS = _get_jobs_with_parameter("lake")
