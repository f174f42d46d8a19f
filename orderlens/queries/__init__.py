"""Built-in queries. Each takes a session and a directory of ``<table>.parquet`` sources, and returns a DataFrame.

Queries that write tables use a scratch directory under ``spark.checkpoint.dir``. To store the tables
permanently, call the underlying job with your own root path.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "tables",
    "metrics",
    "reports",
    "profiling",
    "quality",
    "layers",
    "incremental",
    "streams",
    "estimates",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
