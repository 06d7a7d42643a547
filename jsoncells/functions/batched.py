"""Arrow UDF helpers for the few operations that have no built-in Spark expression."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def pickle_module_by_value(func: Callable) -> Callable:
    """Register a function's module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def map_values(
    func: Callable[[str], Any], column: Column | str, return_type: pa.DataType
) -> Column:
    """Apply a Python function to each value of a string column, preserving nulls."""
    pickle_module_by_value(func)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else func(v) for v in values.to_pylist()], return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(column)
