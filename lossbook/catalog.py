"""Catalog of named queries: functions that take a SparkSession and a table directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "lossbook.sources",
    "lossbook.operators",
    "lossbook.plans",
    "lossbook.jobs",
    "lossbook.analytics",
    "lossbook.audits",
    "lossbook.models",
)


def discover_queries(packages: Iterable[str] = QUERY_PACKAGES) -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in packages)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
