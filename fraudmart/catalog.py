"""Discovery of named queries."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "sources",
    "warehouse",
    "rules",
    "streaming",
    "quality",
    "analytics",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, sf_dir)`` functions in each package's ``queries`` module, by name."""
    return {
        name: member
        for package in PACKAGES
        for name, member in vars(import_module(f"fraudmart.{package}.queries")).items()
        if isfunction(member)
        and list(signature(member).parameters)[:2] == ["spark", "sf_dir"]
    }
