"""Ready-to-run jobs and reports for a feed dataset: ``query(spark, data_dir) -> DataFrame``.

``jsoncells.sources.datasets`` lists the dataset's tables, which are read-only. Queries write to a new
workspace and copy any table they modify. Row keys are returned as hex strings.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "imports",
    "counting",
    "flattening",
    "jobs",
    "tables",
    "recovery",
    "audits",
    "profiles",
    "graph",
    "streams",
    "estimates",
    "models",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
