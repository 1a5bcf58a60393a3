"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showsift.queries import (
    cleaning,
    clustering,
    profiling,
    search,
    similarity,
    streams,
    updates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            profiling,
            clustering,
            similarity,
            search,
            updates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
