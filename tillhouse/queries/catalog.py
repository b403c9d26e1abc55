"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cleaning,
    control,
    dimensions,
    facts,
    files,
    marts,
    runs,
    staging,
    streams,
    views,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: query
        for module in (
            cleaning,
            files,
            staging,
            dimensions,
            facts,
            marts,
            views,
            control,
            streams,
            runs,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
