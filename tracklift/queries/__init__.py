"""Predefined queries and jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Any output is written to a new directory under ``spark.checkpoint.dir``; for a custom path, call ``tracklift.plans``
or ``tracklift.streaming`` directly. Queries expressible in SQL have an independent DuckDB reference implementation
in ``sql/<function name>.sql``, and the tests check that the Spark and SQL results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(name: str) -> str:
    """Return the reference SQL for the query ``name``. It reads from views named after the input tables."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
