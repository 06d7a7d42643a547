"""Jobs that export a table to a new directory, in a different layout or as a point-in-time snapshot.

If the output directory already exists, every job fails without modifying it.
"""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.functions.keys import key_prefix_as_uint
from jsoncells.operators import authors, keys, rows, versions
from jsoncells.sources.tables import open_cell_table
from jsoncells.sources.text_files import fail_if_exists
from jsoncells.workspace import checkpoint

LAST_KEY_POSITION = 2**32 - 1


def snapshot_as_of(
    spark: SparkSession, table: str, version: int, output_dir: str
) -> DataFrame:
    """Write and return a snapshot of the cell table as of ``version``, in microseconds since the Unix epoch."""
    return _write_and_read_back(
        versions.current_cells(
            versions.filter_as_of(open_cell_table(spark, table).writes(), version)
        ),
        output_dir,
    )


def split_by_key_range(
    spark: SparkSession, table: str, output_dir: str, n_split_points: int = 9
) -> DataFrame:
    """Write the current cells, sorted and partitioned into equal-width row key ranges.

    Returns statistics for each range. The number of tasks writing a range scales with its size, and
    reading its files in name order preserves the sort order.
    """
    fail_if_exists(spark, output_dir)
    cells = versions.current_cells(open_cell_table(spark, table).writes())
    with_position = cells.selectExpr(
        "*", f"{key_prefix_as_uint('row_key')} AS position"
    )
    with_range_id = keys.assign_key_ranges(
        with_position, "position", 0, LAST_KEY_POSITION, n_split_points
    )
    sorted_cells = with_range_id.selectExpr(*cells.columns, "range_id").orderBy(
        "range_id", *versions.CELL_KEY
    )
    return keys.compute_range_stats(
        _write_and_read_back(sorted_cells, output_dir, "range_id"), n_split_points + 1
    )


def build_author_index(
    spark: SparkSession, table: str, family: str, qualifier: str, output_dir: str
) -> DataFrame:
    """Write and return the index from author to row keys.

    The index is sorted, so filters on author and position can skip pages using Parquet statistics.
    """
    fail_if_exists(spark, output_dir)
    return _write_and_read_back(
        authors.author_index(open_cell_table(spark, table).column(family, qualifier)),
        output_dir,
    )


def rejoin_info_link(
    spark: SparkSession, info: str, link: str, family: str, output_dir: str
) -> DataFrame:
    """Combine the two routed tables into one wide table, then write and return it."""
    tables = (
        versions.filter_by_family(open_cell_table(spark, path).writes(), family)
        for path in (info, link)
    )
    return _write_and_read_back(rows.rejoin_info_link(*tables), output_dir)


def export_json_lines(
    spark: SparkSession, table: str, family: str, output_dir: str
) -> DataFrame:
    """Export one column family as JSON Lines, one object per row, and return ``row_key, n_fields, line``."""
    fail_if_exists(spark, output_dir)
    cells = versions.current_cells(
        versions.filter_by_family(open_cell_table(spark, table).writes(), family)
    )
    lines = checkpoint(rows.to_json_lines(cells))
    lines.selectExpr("line").write.text(output_dir, lineSep="\n")
    return lines


def _write_and_read_back(
    df: DataFrame, output_dir: str, *partition_by: str
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
