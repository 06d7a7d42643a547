"""Queries that import files, lines and cell writes into tables."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import deliveries, keys
from jsoncells.plans import importing
from jsoncells.queries.common import (
    RECORD_COLUMN,
    read_current_cells,
    hex_encode_keys,
    copy_table_to_workspace,
)
from jsoncells.sources import text_files
from jsoncells.sources.datasets import read_table
from jsoncells.sources.snapshots import Snapshots
from jsoncells.workspace import Workspace


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode every line of the raw feed files, including blank and duplicate lines."""
    return text_files.read_lines(spark, _unpack_feed_files(Workspace(spark), data_dir))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw lines that are not JSON objects, by file and line number, for fixing before an import."""
    lines_df = text_files.read_lines_with_positions(
        spark, _unpack_feed_files(Workspace(spark), data_dir)
    )
    file_name_expr = f"{text_files.decode_file_name('file_path')} AS file_name"
    return deliveries.find_invalid_lines(lines_df).selectExpr(
        file_name_expr, "line_no", "line", "error"
    )


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming lines, returning each with its content key and occurrence count."""
    return hex_encode_keys(
        keys.dedup_by_content(read_table(spark, data_dir, "feed_lines"))
    )


def key_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each incoming line to a cell keyed by content, without deduplicating."""
    return hex_encode_keys(
        keys.to_column_cells(
            keys.key_by_content(read_table(spark, data_dir, "feed_lines")),
            *RECORD_COLUMN,
        )
    )


def import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw feed files into a new table, one cell per distinct line, and read it back."""
    workspace = Workspace(spark)
    table = workspace.path("table")
    importing.import_files(
        spark, _unpack_feed_files(workspace, data_dir), table, *RECORD_COLUMN
    )
    return read_current_cells(spark, table)


def import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lines into the existing table by content key and return all current cells."""
    table = copy_table_to_workspace(Workspace(spark), data_dir, "json_cells")
    importing.import_lines(
        read_table(spark, data_dir, "feed_lines"), table, *RECORD_COLUMN
    )
    return read_current_cells(spark, table)


def import_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import only lines that have never been stored, so a redelivered line cannot overwrite an edit."""
    table = copy_table_to_workspace(Workspace(spark), data_dir, "json_cells")
    importing.import_lines(
        read_table(spark, data_dir, "feed_lines"), table, *RECORD_COLUMN, only_new=True
    )
    return read_current_cells(spark, table)


def import_by_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lines by author and link, so a redelivered post replaces the earlier one."""
    workspace = Workspace(spark)
    table = workspace.path("posts")
    importing.import_by_natural_key(
        read_table(spark, data_dir, "feed_lines"), table, workspace.path("rejects")
    )
    return (
        importing.natural_key_table(spark, table)
        .current()
        .drop("file_name", "byte_offset")
    )


def load_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming lines that match the post schema into a typed table and quarantine the rest."""
    workspace = Workspace(spark)
    table = workspace.path("typed")
    importing.load_typed_records(
        read_table(spark, data_dir, "feed_lines"), table, workspace.path("quarantine")
    )
    return hex_encode_keys(Snapshots(spark, table).read())


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming cell writes into the flattened table (last write wins) and quarantine invalid ones."""
    workspace = Workspace(spark)
    table = copy_table_to_workspace(workspace, data_dir, "flat_cells")
    importing.apply_puts(
        read_table(spark, data_dir, "cell_puts"), table, workspace.path("quarantine")
    )
    return read_current_cells(spark, table)


def _unpack_feed_files(workspace: Workspace, data_dir: str) -> str:
    files_dir = workspace.path("files")
    text_files.unpack_files(
        read_table(workspace.spark, data_dir, "feed_files"), files_dir
    )
    return files_dir
