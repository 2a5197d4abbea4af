"""Catalog of named queries and their equivalent SQL, discovered by module introspection."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from footfall.plans import (
    funnels,
    graph,
    logs,
    models,
    navigation,
    raw,
    sessions,
    streams,
    topic,
)

Query = Callable[..., DataFrame]

MODULES = (navigation, funnels, logs, topic, raw, sessions, streams, graph, models)


def discover_queries(modules: Iterable[ModuleType] = MODULES) -> dict[str, Query]:
    """Map names to public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None`` if it has no ``*_SQL`` constant."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
