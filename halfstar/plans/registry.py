"""Registry mapping job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.plans import (
    audits,
    estimates,
    feeds,
    graphs,
    loading,
    measuring,
    profiles,
    publishing,
    recommending,
    reports,
)

MODULES = (
    reports,
    loading,
    profiles,
    audits,
    measuring,
    recommending,
    publishing,
    graphs,
    estimates,
    feeds,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
