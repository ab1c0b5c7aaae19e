"""Discover the predefined queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskframe import plans

Query = Callable[[SparkSession, str], DataFrame]

_OUTPUT_PARAMS = ("output", "output_dir", "model_dir", "vocabulary_path")


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not name.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_output_param(query: Query) -> str | None:
    """Return the name of the query's output path parameter, or None if it has none."""
    parameters = inspect.signature(query).parameters
    return next((name for name in _OUTPUT_PARAMS if name in parameters), None)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in a module."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(name, function)
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from every module in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        queries |= discover_queries(importlib.import_module(module_info.name))
    return queries
