"""Predefined queries that run each job against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new
temporary directory and return the output read back from it; the input directory is never modified.
The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "feed",
    "ingestion",
    "capture",
    "warehouse",
    "marts",
    "audits",
    "reports",
    "streams",
    "places",
    "models",
)


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
