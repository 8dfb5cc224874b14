"""Registry of built-in queries for the CLI. Each takes a SparkSession and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "reports.queries",
    "model.queries",
    "model.steps",
    "sources.queries",
    "quality.queries",
    "analytics.queries",
    "changes.queries",
    "streaming.queries",
    "mining.queries",
    "learning.queries",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (importlib.import_module(f"starcart.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
