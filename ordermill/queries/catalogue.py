"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    bronze_steps,
    estimates,
    gold,
    ingest,
    products,
    quality,
    reports,
    rule_breakers,
    silver,
    silver_steps,
    streams,
)

_MODULES = (
    ingest,
    silver,
    gold,
    products,
    streams,
    quality,
    reports,
    estimates,
    bronze_steps,
    silver_steps,
    rule_breakers,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(func, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}
