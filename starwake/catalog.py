"""Registry of job and report entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

EntryPoint = Callable[..., DataFrame]

_MODULES = (
    "plans.ingestion.jobs",
    "plans.ingestion.reports",
    "plans.history.jobs",
    "plans.history.adoption",
    "plans.history.reports",
    "plans.models.jobs",
    "plans.models.reports",
    "plans.dashboard.jobs",
    "plans.dashboard.reports",
    "plans.quality.jobs",
    "plans.quality.reports",
    "plans.momentum.reports",
    "plans.labels.jobs",
    "plans.labels.reports",
    "plans.searches.reports",
    "plans.learned.jobs",
    "plans.learned.reports",
    "streaming.history",
    "streaming.repositories",
    "streaming.totals",
)


def entry_points() -> dict[str, EntryPoint]:
    """Return the entry points of all registered modules, keyed by name."""
    modules = (import_module(f"starwake.{path}") for path in _MODULES)
    return {
        name: job
        for module in modules
        for name, job in get_module_entry_points(module).items()
    }


def get_module_entry_points(module: ModuleType) -> dict[str, EntryPoint]:
    """Find the functions defined in `module` that take `(spark, source)` and return a DataFrame."""
    functions_by_name = {}
    for name, function in vars(module).items():
        if inspect.isfunction(function) and function.__module__ == module.__name__:
            signature = inspect.signature(function)
            takes_source = list(signature.parameters)[:2] == ["spark", "source"]
            if takes_source and signature.return_annotation == "DataFrame":
                functions_by_name[name] = function
    return functions_by_name
