"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.queries import (
    audits,
    clients,
    dashboards,
    indicators,
    loading,
    maintenance,
    models,
    publishing,
    risk,
    strategies,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    publishing,
    indicators,
    maintenance,
    audits,
    dashboards,
    strategies,
    risk,
    clients,
    models,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
