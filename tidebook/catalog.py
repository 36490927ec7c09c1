"""Catalog of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "warehouse",
    "quality",
    "serving",
    "trends",
    "risk",
    "markets",
    "holders",
    "streaming",
    "models",
)


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_package_queries(package: str) -> dict[str, Query]:
    return get_public_functions(import_module(f"tidebook.{package}.queries"))


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and an input directory, and returns a DataFrame."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
