"""Registry of built-in jobs, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin.plans import (
    catalog,
    dashboard,
    delivery,
    estimates,
    loading,
    orders,
    statuses,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        dashboard,
        orders,
        statuses,
        delivery,
        catalog,
        loading,
        streams,
        estimates,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
