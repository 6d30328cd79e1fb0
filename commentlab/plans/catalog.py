"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from commentlab.plans import (
    deliveries,
    evaluation,
    features,
    labels,
    ngrams,
    sentiment,
    text,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        text,
        ngrams,
        labels,
        features,
        training,
        evaluation,
        sentiment,
        deliveries,
    )
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
