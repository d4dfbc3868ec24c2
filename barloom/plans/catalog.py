"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import (
    audits,
    features,
    indicators,
    ingest,
    models,
    panel,
    sequences,
    streams,
    universe,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    ingest,
    panel,
    audits,
    universe,
    indicators,
    features,
    sequences,
    models,
    streams,
]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
