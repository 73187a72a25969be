"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables also take an `output_dir`, which defaults to a new scratch directory.
Queries that can be expressed in SQL are paired with a DuckDB reference query for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    submodules = [module.name for module in pkgutil.iter_modules(__path__)]
    query_modules = [
        f"{__name__}.{name}" for name in submodules if not name.startswith("common")
    ]
    return {
        name: query
        for module_name in query_modules
        for name, query in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if query.__module__ == module_name and not name.startswith("_")
    }
