"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimtide.queries import (
    fraud,
    history,
    ingest,
    lakehouse,
    layout,
    learned,
    named,
    pricing,
    quality,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        ingest,
        lakehouse,
        serving,
        named,
        history,
        layout,
        quality,
        fraud,
        pricing,
        streams,
        learned,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
