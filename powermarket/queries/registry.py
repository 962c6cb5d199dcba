"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from powermarket.queries import (
    bronze,
    dashboard,
    documents,
    gold,
    incremental,
    learning,
    prices,
    quality,
    renewables,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    bronze,
    documents,
    gold,
    dashboard,
    quality,
    incremental,
    streams,
    prices,
    renewables,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
