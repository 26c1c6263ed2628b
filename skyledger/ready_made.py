"""Discovery of built-in queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "models",
    "reports",
    "serving",
    "quality",
    "incremental",
    "streaming",
    "analysis",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect, by name, the public functions in each package's `queries` module that return a DataFrame."""
    modules = (import_module(f"skyledger.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and signature(function).return_annotation is DataFrame
    }
