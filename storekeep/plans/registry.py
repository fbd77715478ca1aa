"""Registry mapping job names to job functions."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from storekeep.plans.backups import folders
from storekeep.plans.catalog import columns, documentation, lists
from storekeep.plans.counts import row_counts, sizes
from storekeep.plans.dictionary import books, lineage
from storekeep.plans.ingest import archives, external, loads, specs
from storekeep.plans.locks import statements, waits
from storekeep.plans.runs import learning, trends
from storekeep.plans.scheduler import projects, requests, schedules
from storekeep.plans.warehouse import layers
from storekeep.streaming import jobs as streams

_MODULES = (
    *(projects, schedules, requests),
    *(columns, lists, documentation),
    *(books, lineage),
    *(row_counts, sizes),
    *(waits, statements),
    folders,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Collect the public functions defined in ``modules`` that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = discover_jobs(*_MODULES)
