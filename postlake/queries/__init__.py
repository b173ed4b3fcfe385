"""Predefined queries, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains Parquet datasets such as ``posts.parquet`` and ``post_feed.parquet``. Queries
expressible in plain SQL have a DuckDB reference implementation, ``<NAME>_SQL``, written for clarity
rather than scale. The tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return discover_queries(
        import_module(m.name) for m in pkgutil.iter_modules(__path__, f"{__name__}.")
    )


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Find the public functions in ``modules`` with the signature ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
