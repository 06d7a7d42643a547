"""Queries that read, reshape and maintain stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.operators import history, keys, rows, versions
from jsoncells.plans import exporting
from jsoncells.queries.common import (
    FAMILY,
    RECORD_COLUMN,
    START_OF_FEBRUARY,
    hex_encode_keys,
    copy_table_to_workspace,
)
from jsoncells.sources.datasets import read_table, table_path
from jsoncells.sources.tables import CellTable
from jsoncells.workspace import Workspace


def scan_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current text and version of every stored record."""
    return hex_encode_keys(
        CellTable(spark, table_path(data_dir, "json_cells")).scan(*RECORD_COLUMN)
    )


def select_rows_by_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the flattened rows that are shared and have a link but no note."""
    conditions = [
        rows.HasCell(FAMILY, "shared", "true"),
        rows.HasCell(FAMILY, "link"),
        rows.LacksCell(FAMILY, "note"),
    ]
    return hex_encode_keys(
        rows.select_rows(read_table(spark, data_dir, "flat_cells"), conditions).drop(
            "version"
        )
    )


def assign_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flattened row's score to one of ten equal-width ranges from 0 to 100."""
    cells = versions.scan_column(
        read_table(spark, data_dir, "flat_cells"), FAMILY, "score"
    )
    score_expr = r"CASE WHEN value RLIKE r'\A-?[0-9]{1,18}\z' THEN try_cast(value AS bigint) END AS score"
    return hex_encode_keys(
        keys.assign_key_ranges(
            cells.selectExpr("row_key", score_expr), "score", lo=0, hi=100, cuts=9
        )
    )


def split_table_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the import table as ten sorted key ranges for a pre-split store and return the load per range."""
    output_dir = Workspace(spark).path("ranges")
    return hex_encode_keys(
        exporting.split_by_key_range(
            spark, table_path(data_dir, "json_cells"), output_dir
        )
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the flattened table to drop old versions, which slow scans; return the remaining writes."""
    workspace = Workspace(spark)
    table = CellTable(spark, copy_table_to_workspace(workspace, data_dir, "flat_cells"))
    workspace.discard(f"flat_cells/{name}" for name in table.compact())
    return hex_encode_keys(table.writes())


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the import table as of February 1, e.g. to recover from a bad run."""
    source_path = table_path(data_dir, "json_cells")
    output_dir = Workspace(spark).path("snapshot")
    return hex_encode_keys(
        exporting.snapshot_as_of(spark, source_path, START_OF_FEBRUARY, output_dir)
    )


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each flattened cell's values, to distinguish updates from reruns."""
    return hex_encode_keys(
        history.build_cell_history(read_table(spark, data_dir, "flat_cells"))
    )


def build_author_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of each author's row keys, newest first, for pagination without a table scan."""
    source_path = table_path(data_dir, "json_cells")
    output_dir = Workspace(spark).path("index")
    return hex_encode_keys(
        exporting.build_author_index(spark, source_path, *RECORD_COLUMN, output_dir)
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened table as one JSON object per row for downstream tools, and return the lines."""
    source_path = table_path(data_dir, "flat_cells")
    output_dir = Workspace(spark).path("lines")
    return hex_encode_keys(
        exporting.export_json_lines(spark, source_path, FAMILY, output_dir)
    )


def rejoin_info_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the info and link tables, write them as one wide table and return it."""
    info_path = table_path(data_dir, "info_cells")
    link_path = table_path(data_dir, "link_cells")
    return hex_encode_keys(
        exporting.rejoin_info_link(
            spark, info_path, link_path, FAMILY, Workspace(spark).path("wide")
        )
    )


def pivot_cells_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the flattened table to one column per common field, with rare fields in a single JSON object."""
    wide_df = rows.pivot_wide(
        versions.filter_by_family(read_table(spark, data_dir, "flat_cells"), FAMILY)
    )
    return hex_encode_keys(wide_df.withColumn("rare_fields", F.to_json("rare_fields")))
