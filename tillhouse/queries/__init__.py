"""Expose every job and report as a function ``(spark, folder) -> DataFrame``.

``folder`` holds one ``<table>.parquet`` per input table and is never modified. A job that changes
tables runs on a scratch copy in the session's shared folder and reads its result back from there.
Dates and outlets are keyword arguments.

Constants named ``*_SQL`` hold equivalent DuckDB queries, used to verify results independently.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "loads",
    "deletes",
    "audits",
    "reports",
    "estimates",
    "selections",
    "steps",
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
