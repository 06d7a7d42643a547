"""Row numbers, running totals and top-k rankings that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.workspace import checkpoint


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark applies this limit in each task before the shuffle, so even a large group shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {k:d}")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number, over all rows or per ``group_cols`` group."""
    return with_running_total(df, "position", "1", order_by, group_cols)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` up to and including each row. The result is sorted.

    The rows are range-partitioned into evenly sized slices, so a large group spans many. Each slice is
    summed independently, and its first group is then offset by that group's total from earlier slices.
    ``order_by`` must have no ties within a group, and ``group_cols`` must contain no nulls.
    """
    # Range bounds are sampled, so checkpoint to keep the partitioning stable across the two reads.
    sliced = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sliced.repartitionById(
        max(1, sliced.rdd.getNumPartitions()), "_slice"
    ).withColumn("_local", F.expr(f"sum({amount})").over(window))
    offsets = F.broadcast(_compute_slice_offsets(sliced, amount, group_cols))
    return (
        local_totals.join(offsets, ["_slice", *group_cols], "left")
        .sortWithinPartitions("_slice", *group_cols, *order_by)
        .selectExpr(*df.columns, f"_local + coalesce(_carried, 0) AS {output_col}")
    )


def _compute_slice_offsets(
    sliced: DataFrame, amount: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return at most one row per slice: the previous slice's last group and that group's running total."""
    slice_totals = sliced.groupBy("_slice", *group_cols).agg(
        F.expr(f"sum({amount}) AS _total")
    )
    if group_cols:
        slice_totals = top_k_per_group(
            slice_totals, ["_slice"], [F.desc(column) for column in group_cols], 1
        )
    return slice_totals.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        F.sum("_total")
        .over(Window.partitionBy(*group_cols).orderBy("_slice"))
        .alias("_carried"),
        *group_cols,
    ).withColumnRenamed("_next", "_slice")
