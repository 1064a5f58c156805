"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.queries import (
    evaluation,
    features,
    ingestion,
    monitoring,
    scoring,
    service,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    features,
    training,
    evaluation,
    scoring,
    service,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
