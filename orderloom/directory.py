"""Registry of built-in queries: every public function in a subpackage's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

# A query takes a SparkSession and the directory containing the shop tables.
Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reports",
    "sources",
    "plans",
    "quality",
    "changes",
    "analytics",
    "estimates",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a subpackage's queries keyed by name, in definition order."""
    module = import_module(f"orderloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of every subpackage in ``PACKAGES``, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
