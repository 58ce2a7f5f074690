"""Discovery of named queries: functions that take ``(spark, source)`` and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "sales.queries",
    "customers.queries",
    "salary.queries",
    "streaming.queries",
    "recipes.loading",
    "recipes.filtering",
    "recipes.joining",
    "recipes.aggregating",
    "recipes.ordering",
    "recipes.converting",
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [import_module(f"tallyhouse.{name}") for name in _QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
