"""Predefined queries over a data directory. Each maps ``(spark, data_dir)`` to a DataFrame.

They connect the tables in ``sources.tables`` to the operators, jobs and streams. Any output is
written to a new directory under ``spark.checkpoint.dir``. The accompanying ``.sql`` files define
the expected results for the tests; see ``statements``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "file_jobs",
    "preparing",
    "building",
    "audits",
    "sites",
    "serving",
    "upkeep",
    "designs",
    "estimating",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
