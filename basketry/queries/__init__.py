"""Predefined queries, each taking a SparkSession and the folder containing the shop's tables.

They use standard parameter values and write any output to scratch storage. Modules ending in
_sql provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "preparation",
    "recall",
    "candidates",
    "features",
    "embeddings",
    "models",
    "ranking",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module_name in QUERY_MODULES
        for name, function in getmembers(
            import_module(f"{__name__}.{module_name}"), isfunction
        )
        if not name.startswith("_")
        and list(signature(function).parameters) == ["spark", "folder"]
    }
