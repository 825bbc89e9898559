"""Predefined queries, each taking a SparkSession and a warehouse or other directory of tables.

Queries that write use a working copy, so the input directory is never modified. Where a result can
be expressed in plain SQL, a matching `*_SQL` constant gives the DuckDB reference query for tests.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in this package's public modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.startswith("_")
    ]
    modules = [import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
