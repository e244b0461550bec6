"""Discover the built-in queries for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanwise import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with signature ``(spark, data_dir)``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
