"""Registry of built-in queries: the public functions of the query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callsheet.queries import (
    customers,
    data_quality,
    jobs,
    months,
    payments,
    planning,
    rule_queue,
    scoring,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    customers,
    payments,
    months,
    rule_queue,
    planning,
    data_quality,
    training,
    scoring,
    jobs,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Reference SQL for each query whose module defines a matching <QUERY_NAME>_SQL constant.
STATEMENTS: dict[str, str] = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
