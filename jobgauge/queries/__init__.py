"""Named queries over a data directory that contains one ``<table>.parquet`` per table.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that run a write job use a scratch store, so the data directory is never modified.
Where a result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query holds the
equivalent DuckDB query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobgauge.queries import (
    associations,
    enrichment,
    ingest,
    market,
    refresh,
    reports,
    sightings,
    streams,
    tagging,
    upkeep,
)

_MODULES = (
    ingest,
    enrichment,
    tagging,
    refresh,
    reports,
    market,
    sightings,
    associations,
    upkeep,
    streams,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def get_catalog() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: Query(
            member, inspect.getdoc(member), getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
