"""Predefined queries that run the operators and jobs on a directory of tables with default settings.

Each query takes a SparkSession and ``data_dir`` and returns a DataFrame. Queries that write output
also accept ``output_dir``; by default they use scratch storage, which is deleted on process exit.
The companion ``*_sql.py`` modules define the exact expected results in DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that have a ``data_dir`` parameter, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
