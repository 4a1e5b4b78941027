"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from weekmart.queries import (
    activity,
    audits,
    estimates,
    ingest,
    maintenance,
    marts,
    streams,
    tasks,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, marts, maintenance, audits, activity, tasks, streams, estimates)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def date_parameters(query: Query) -> list[str]:
    """Return the names of a query's ``date`` parameters."""
    return [name for name, hint in get_type_hints(query).items() if hint is date]


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent ``*_SQL`` statement from the query's module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
