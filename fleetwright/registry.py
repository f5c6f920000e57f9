"""Registry of built-in queries, discovered from the ``queries`` and ``steps`` modules."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from fleetwright import plans, streaming
from fleetwright.plans import connected

QueryRegistry = dict[str, Callable[..., DataFrame]]


def get_builtin_queries() -> QueryRegistry:
    """Return the built-in queries. Each takes a session, a data directory and keyword options."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name.endswith((".queries", ".steps"))
    ]
    return discover_queries(*map(import_module, module_names))


def get_database_jobs() -> QueryRegistry:
    """Return the jobs that take a database connections file instead of a data directory."""
    return discover_queries(connected, taking="connections")


def discover_queries(*modules: ModuleType, taking: str = "data_dir") -> QueryRegistry:
    """Return the public functions in ``modules`` that have the parameter named by ``taking``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and taking in inspect.signature(function).parameters
    }
