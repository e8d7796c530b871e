"""Predefined queries. Each takes a SparkSession and a raw data directory and returns a DataFrame.

Queries that write tables run the jobs in :mod:`unspent.plans` and :mod:`unspent.streaming` in a
new warehouse under ``spark.checkpoint.dir`` and read their results back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from unspent.queries import (
    analyses,
    audits,
    core,
    dashboard,
    learned,
    loads,
    runs,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in (loads, core, runs, audits, dashboard, analyses, learned, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
