"""Key lines by content hash and partition a key space into ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions.keys import content_key
from jsoncells.operators.versions import validate_column

LINE_KEY_EXPR = f"{content_key('line')} AS row_key"


def key_by_content(lines: DataFrame) -> DataFrame:
    """Return each unparsed ``line`` as ``row_key, value``, keyed by the hash of its exact text."""
    return lines.selectExpr(LINE_KEY_EXPR, "line AS value")


def dedup_by_content(lines: DataFrame, partition_by_key: bool = False) -> DataFrame:
    """Like ``key_by_content``, but deduplicate the lines and add their occurrence count as ``n_lines``.

    Grouping by the line needs no sort. ``partition_by_key`` does sort, but leaves the rows partitioned
    by ``row_key``, which avoids a second shuffle of the lines in a downstream join or bucketed write.
    """
    n_lines = F.expr("count(*) AS n_lines")
    if partition_by_key:
        return (
            key_by_content(lines)
            .groupBy("row_key")
            .agg(F.expr("max(value) AS value"), n_lines)
        )
    return (
        lines.groupBy("line")
        .agg(n_lines)
        .selectExpr(LINE_KEY_EXPR, "line AS value", "n_lines")
    )


def to_column_cells(df: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Convert ``row_key, value`` rows to cells with the given ``family`` and ``qualifier``."""
    validate_column(family, qualifier)
    return df.select(
        "row_key",
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        "value",
    )


def assign_key_ranges(
    df: DataFrame, key_col: str, lo: int, hi: int, cuts: int
) -> DataFrame:
    """Add ``range_id, range_lo, range_hi`` for ``cuts + 1`` equal-width ranges from ``lo`` to ``hi``.

    Upper bounds are exclusive, except in the last range, which also covers the remainder of the division.
    Rows whose ``key_col`` is null or out of bounds are kept, with null range columns.
    """
    if cuts < 1:
        raise ValueError(f"at least one cut is needed, got {cuts}")
    step = (hi - lo) // (cuts + 1)
    if step < 1:
        raise ValueError(f"{lo} to {hi} is too narrow for {cuts} cuts")
    # An interval wider than half the 64-bit range needs decimal arithmetic to avoid overflow.
    suffix = "L" if hi - lo < 2**63 else "BD"
    start = f"({lo}{suffix})"
    width = f"{step}{suffix}"
    range_id = f"int(least(({key_col} - {start}) div {width}, {cuts}))"
    return df.selectExpr(
        "*",
        f"CASE WHEN {key_col} BETWEEN {lo} AND {hi} THEN {range_id} END AS range_id",
    ).selectExpr(
        "*",
        f"bigint({start} + range_id * {width}) AS range_lo",
        f"bigint(if(range_id = {cuts}, {hi}, {start} + (range_id + 1) * {width})) AS range_hi",
    )


def compute_range_stats(cells: DataFrame, n_ranges: int) -> DataFrame:
    """Return row, cell and byte counts and min/max keys per ``range_id`` below ``n_ranges``, including empty ones."""
    row_stats = cells.groupBy("range_id", "row_key").agg(
        F.expr("count(*) AS n_cells"), F.expr("sum(octet_length(value)) AS value_bytes")
    )
    range_stats = row_stats.groupBy("range_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(n_cells) AS n_cells"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr("min(row_key) AS first_key"),
        F.expr("max(row_key) AS last_key"),
    )
    all_ranges = cells.sparkSession.range(n_ranges).selectExpr("int(id) AS range_id")
    return all_ranges.join(range_stats, "range_id", "left").fillna(0)
