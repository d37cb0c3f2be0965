"""Predefined queries over a data folder that holds the shop's tables as ``<name>.parquet``.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. The data folder is read-only:
a query that publishes output writes it to a fresh workspace and returns what it reads back.

Where a result can be specified exactly, a ``*_SQL`` constant beside the query gives the equivalent
DuckDB SQL. The library never runs these; the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions of every submodule except ``inputs``."""
    module_names = {module.name for module in pkgutil.iter_modules(__path__)} - {
        "inputs"
    }
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in sorted(module_names)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
