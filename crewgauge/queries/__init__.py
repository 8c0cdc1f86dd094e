"""Predefined reports and jobs that run on a folder of Parquet extracts.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables do so in a
new ``Workspace``. Where a result can be reproduced exactly, a ``<NAME>_SQL`` constant next to the function
provides a reference query in DuckDB SQL, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        queries |= discover_queries(
            importlib.import_module(f"{__name__}.{module_info.name}")
        )
    return dict(sorted(queries.items()))


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is named ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }
