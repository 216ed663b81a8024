"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    enrichment,
    fitting,
    messages,
    monitoring,
    processing,
    racing,
    scoring,
    storage,
)

_MODULES = (
    processing,
    messages,
    enrichment,
    scoring,
    fitting,
    storage,
    monitoring,
    racing,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
