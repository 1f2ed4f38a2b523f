"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custlens.queries import (
    baskets,
    cohorts,
    concentration,
    historical_value,
    ingest,
    personas,
    predicted_value,
    quality,
    rfm,
    sales,
    scoring,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    quality,
    sales,
    rfm,
    concentration,
    historical_value,
    scoring,
    predicted_value,
    cohorts,
    baskets,
    personas,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return a listing of each query's name followed by its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
