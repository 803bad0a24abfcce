"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the feeds declared in :mod:`strata.sources.feeds`. Queries that persist tables
write them to a new folder in the shared workspace. Each module has a companion ``<module>_sql``
with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all queries by name: the public functions of the modules in this package."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
