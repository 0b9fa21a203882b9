"""Predefined queries: functions of ``(spark, data_dir)`` that return a DataFrame.

Each query runs a job with its default settings on the tables in a data directory. Any output is
written to a scratch directory that lasts for the lifetime of the application; to persist it, run
the job directly with your own output path. Where a result can be expressed in plain SQL, a
reference statement in DuckDB's dialect is defined next to the query, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    catalog = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _has_query_signature(member)
            ):
                catalog[name] = member
    return catalog


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _has_query_signature(func: Callable) -> bool:
    return list(inspect.signature(func).parameters) == ["spark", "data_dir"]
