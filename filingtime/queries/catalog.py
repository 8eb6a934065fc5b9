"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filingtime.errors import InputError
from filingtime.queries import (
    archive,
    audit,
    baseline,
    bootstrap,
    collection,
    predictions,
    releases,
    reports,
    resolution,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    archive,
    bootstrap,
    resolution,
    collection,
    audit,
    baseline,
    releases,
    reports,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Look up a query by name, raising ``InputError`` if it does not exist."""
    queries = get_all_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name]
