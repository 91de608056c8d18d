"""Registry of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from afterbell.queries import (
    checks,
    daily,
    feeds,
    indicators,
    market,
    models,
    prices,
    signals,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    daily,
    feeds,
    prices,
    indicators,
    checks,
    signals,
    market,
    streams,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query packages, keyed by name."""
    return {
        name: member
        for package in _QUERY_PACKAGES
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and name[0] != "_"
    }
