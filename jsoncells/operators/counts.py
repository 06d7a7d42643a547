"""Row counts by key, and job-level counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` for each distinct key, using map-side aggregation."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS n"))


def sort_by_key(counts: DataFrame, key: str = "key") -> DataFrame:
    """Sort globally by key, in ascending UTF-8 byte order."""
    return counts.orderBy(key)


def counter_columns() -> list[Column]:
    """Return the aggregates for ``compute_job_counters``. A job reads one cell per row, so ``n_cols`` equals ``n_rows``."""
    return [
        F.expr("count(*) AS n_rows"),
        F.expr("count(*) AS n_cols"),
        F.expr("count_if(error IS NULL) AS n_valid"),
        F.expr("count(error) AS n_error"),
    ]


def compute_job_counters(validated_records: DataFrame, *group_keys: str) -> DataFrame:
    """Count the rows and cells processed, and the valid and rejected rows."""
    return validated_records.groupBy(*group_keys).agg(*counter_columns())


def count_gains_and_losses(key_changes: DataFrame) -> DataFrame:
    """Return ``key, n_gained, n_lost`` for rows that changed from ``old_key`` to ``new_key``; either may be null."""
    deltas = key_changes.where("old_key IS DISTINCT FROM new_key").selectExpr(
        "stack(2, new_key, 1, 0, old_key, 0, 1) AS (key, gained, lost)"
    )
    return (
        deltas.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr("sum(gained) AS n_gained"), F.expr("sum(lost) AS n_lost"))
    )
