"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwright.queries import (
    estimates,
    fleet,
    health,
    ingestion,
    lifecycle,
    places,
    predictions,
    search,
    streams,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    lifecycle,
    trips,
    search,
    streams,
    health,
    fleet,
    places,
    estimates,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
