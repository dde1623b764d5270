"""Built-in queries over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains the tables listed in :mod:`plaintscope.sources.catalog`. Queries that run a
job write to a new directory under ``spark.checkpoint.dir`` and return the job's output. To
customize paths and settings, call the jobs and operators directly.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
