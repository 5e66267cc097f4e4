"""Predefined queries over a data directory containing one `<table>.parquet` per table.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write to a new directory under
`spark.checkpoint.dir`; call the job in `patronage.plans` or `patronage.streaming` to choose the output path.

Queries that can be expressed in SQL are followed by an equivalent `*_SQL` constant in DuckDB's dialect. The tests
use it as an independent reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import customers, lines, loyalty, runs, scoring, streams, tiering


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (lines, customers, scoring, tiering, loyalty, runs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
