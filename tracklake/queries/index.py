"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklake import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``spark, data_dir``."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
