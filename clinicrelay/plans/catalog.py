"""Discover runnable jobs and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clinicrelay.plans import (
    audits,
    dead_letters,
    decoding,
    destinations,
    eligibility,
    feed_health,
    feeds,
    ledger,
    models,
    patients,
    routing,
    service,
    streams,
    supply,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    feeds,
    decoding,
    routing,
    eligibility,
    service,
    streams,
    audits,
    destinations,
    dead_letters,
    feed_health,
    ledger,
    supply,
    patients,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
