"""Validate cell writes (puts) from external systems and resolve conflicts between them."""

from pyspark.sql import DataFrame

from jsoncells.operators.records import filter_valid_rows
from jsoncells.operators.versions import CELL_KEY, get_latest_by_key

PUT_ORDER = ("put_at", "put_id")


def validate_puts(puts: DataFrame) -> DataFrame:
    """Add ``error``, which identifies the first missing required field. An empty value is valid."""
    return puts.selectExpr(
        "*",
        """CASE
            WHEN coalesce(row_key, x'') = x'' THEN 'missing_row_key'
            WHEN coalesce(family, '') = '' THEN 'missing_family'
            WHEN coalesce(qualifier, '') = '' THEN 'missing_qualifier'
            WHEN value IS NULL THEN 'missing_value' END AS error""",
    )


def get_invalid_puts(puts: DataFrame) -> DataFrame:
    """Return the distinct invalid puts with their ``error``."""
    return validate_puts(puts).where("error IS NOT NULL").distinct()


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest valid put for each cell, breaking ties by highest ``put_id``."""
    return get_latest_by_key(
        filter_valid_rows(validate_puts(puts)).drop("error"), CELL_KEY, PUT_ORDER
    )
