"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cliptally.plans import (
    analyses,
    archives,
    estimates,
    merges,
    messaging,
    snapshots,
    stores,
    streams,
    totals,
)

_MODULES = (
    totals,
    merges,
    snapshots,
    archives,
    messaging,
    stores,
    streams,
    analyses,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
