"""Resolve a table's write history into its current or point-in-time state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")


def validate_column(family: str, qualifier: str) -> None:
    """Raise ``ValueError`` if the column family or qualifier is missing."""
    if not family or not qualifier:
        raise ValueError(
            f"a column needs a family and a qualifier, got {family!r} and {qualifier!r}"
        )


def get_latest_by_key(
    writes: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("version",)
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Uses an aggregate rather than a window, so a hot key is partially aggregated to one row per
    task before the shuffle.
    """
    value_cols = [name for name in writes.columns if name not in key_cols]
    order_expr = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    latest_values = [
        F.expr(f"max_by({name}, {order_expr}) AS {name}") for name in value_cols
    ]
    return writes.groupBy(*key_cols).agg(*latest_values).selectExpr(*writes.columns)


def current_cells(writes: DataFrame) -> DataFrame:
    """Return the latest version of each cell, omitting cells where that is a tombstone (null value)."""
    return get_latest_by_key(writes, CELL_KEY).where("value IS NOT NULL")


def filter_as_of(writes: DataFrame, version: int | None) -> DataFrame:
    """Return the writes at or before ``version``, or all writes if it is ``None``."""
    return writes if version is None else writes.where(f"version <= {version:d}")


def filter_after(writes: DataFrame, version: int | None) -> DataFrame:
    """Return the writes after ``version``, or all writes if it is ``None``."""
    return writes if version is None else writes.where(f"version > {version:d}")


def filter_by_family(writes: DataFrame, family: str) -> DataFrame:
    """Return the writes to one column family."""
    return writes.where(F.col("family") == family)


def get_column_writes(writes: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Return ``row_key, value, version`` for every write to one column."""
    validate_column(family, qualifier)
    column_writes = filter_by_family(writes, family).where(
        F.col("qualifier") == qualifier
    )
    return column_writes.selectExpr("row_key", "value", "version")


def get_current_values(column_writes: DataFrame) -> DataFrame:
    """Return the latest write to one column for each row key, omitting deleted cells."""
    return get_latest_by_key(column_writes, ["row_key"]).where("value IS NOT NULL")


def scan_column(writes: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Return ``row_key, value, version`` for one column's current cells, omitting rows without the column."""
    return get_current_values(get_column_writes(writes, family, qualifier))
