"""Query discovery: find the public functions that take a session and a data directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "cabstand.reports",
    "cabstand.audits",
    "cabstand.plans",
    "cabstand.streaming",
    "cabstand.models",
)


def _is_query(name: str, function: Callable) -> bool:
    return not name.startswith("_") and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]


def find_queries() -> dict[str, Query]:
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == module_info.name and _is_query(name, f)
            }
    return queries
