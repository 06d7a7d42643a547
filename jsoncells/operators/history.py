"""Build cell history from a table's writes: the periods in which each cell held a given value."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.operators.joins import find_skewed_keys
from jsoncells.operators.versions import CELL_KEY

# Increasing version bucket widths. A bucket receives at most 20,000 periods per cell from the previous level.
VERSION_BUCKET_WIDTHS = (10**4, 10**8, 10**12)


def build_cell_history(
    writes: DataFrame, bucket_widths: Sequence[int] = VERSION_BUCKET_WIDTHS
) -> DataFrame:
    """Return each cell's periods as ``value, from_version, to_version, n_writes``; the current one is open-ended.

    Non-skewed cells use a single window. Skewed cells are bucketed by version so no task gets all their writes.
    """
    periods = writes.selectExpr(
        *CELL_KEY,
        "value",
        "version AS from_version",
        "bigint(NULL) AS to_version",
        "1L AS n_writes",
    )
    is_skewed = F.xxhash64(*CELL_KEY).isin(list(find_skewed_keys(writes, CELL_KEY)))
    non_skewed = _merge_adjacent_periods(
        periods.where(~is_skewed).repartition(*CELL_KEY).distinct(), CELL_KEY
    )
    skewed_parts = _merge_by_version_buckets(
        periods.where(is_skewed).distinct(), bucket_widths
    )
    return (
        reduce(DataFrame.unionByName, skewed_parts, non_skewed)
        .where("value IS NOT NULL")
        .drop("period")
    )


def _merge_by_version_buckets(
    periods: DataFrame, bucket_widths: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield the finalized periods per level. A bucket's first and last may extend beyond it, so move up a level."""
    is_boundary = "period = 1 OR to_version IS NULL"
    for width in bucket_widths:
        bucketed = periods.selectExpr("*", f"from_version div {width:d} AS stretch")
        merged = _merge_adjacent_periods(bucketed, [*CELL_KEY, "stretch"]).drop(
            "stretch"
        )
        yield merged.where(f"NOT ({is_boundary})")
        periods = merged.where(is_boundary).drop("period")
    yield _merge_adjacent_periods(periods, CELL_KEY)


def _merge_adjacent_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each open-ended period with the next if their values are equal, numbering the results in ``period``."""
    window = Window.partitionBy(*group_cols).orderBy("from_version")
    with_adjacent = periods.withColumns(
        {
            "previous": F.lag("value").over(window),
            "follows_open": F.expr("lag(to_version IS NULL, 1, false)").over(window),
            "to_version": F.coalesce("to_version", F.lead("from_version").over(window)),
        }
    )
    period_id = F.expr("count_if(NOT (follows_open AND previous <=> value))").over(
        window
    )
    return (
        with_adjacent.withColumn("period", period_id)
        .groupBy(*group_cols, "period", "value")
        .agg(
            F.expr("min(from_version) AS from_version"),
            F.expr("max_by(to_version, from_version) AS to_version"),
            F.expr("sum(n_writes) AS n_writes"),
        )
    )
