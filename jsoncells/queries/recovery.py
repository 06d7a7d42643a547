"""Queries that recover rejected records and correct stored tables."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.plans import corrections, flattening, recovery, rewrites
from jsoncells.queries.common import (
    FAMILY,
    RECORD_COLUMN,
    START_OF_FEBRUARY,
    union_with_table_name,
    read_current_cells,
    read_routed_cells,
    hex_encode_keys,
    copy_table_to_workspace,
)
from jsoncells.sources.datasets import table_path
from jsoncells.workspace import Workspace

_CELL_TABLES = ("json_cells", "flat_cells", "info_cells", "link_cells")


def replay_null_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records, then add the non-null fields of records rejected for a null value."""
    return hex_encode_keys(
        recovery.replay_null_rejects(spark, *_run_flatten_job(spark, data_dir), FAMILY)
    )


def repair_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records, then add the recoverable fields of malformed records."""
    return hex_encode_keys(
        recovery.replay_malformed_rejects(
            spark, *_run_flatten_job(spark, data_dir), FAMILY
        )
    )


def repair_escaped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode non-ASCII text stored as byte escapes in the flattened table."""
    return hex_encode_keys(
        recovery.repair_escaped_cells(
            spark, copy_table_to_workspace(Workspace(spark), data_dir, "flat_cells")
        )
    )


def roll_back_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a copy of the flattened table to February 1, in place, and return its current cells."""
    path = copy_table_to_workspace(Workspace(spark), data_dir, "flat_cells")
    corrections.roll_back(spark, path, START_OF_FEBRUARY)
    return read_current_cells(spark, path)


def drop_equivalent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that differ only in serialization to avoid double counting; return the import table."""
    path = copy_table_to_workspace(Workspace(spark), data_dir, "json_cells")
    corrections.drop_equivalent_records(spark, path, *RECORD_COLUMN)
    return read_current_cells(spark, path)


def move_misrouted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misrouted cells to the correct table and return the cells of both routed tables."""
    workspace = Workspace(spark)
    info_path, link_path = (
        copy_table_to_workspace(workspace, data_dir, name)
        for name in ("info_cells", "link_cells")
    )
    corrections.move_misrouted_cells(spark, info_path, link_path, FAMILY)
    return read_routed_cells(spark, info_path, link_path)


def erase_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tables without any row that ever named either of two authors; return the remaining cells."""
    table_paths = _get_cell_table_paths(data_dir)
    output_dir = Workspace(spark).path("erased")
    rewrites.erase_authors(
        spark,
        table_paths,
        "json_cells",
        *RECORD_COLUMN,
        ["nabol_relay", "fenuth_desk"],
        output_dir,
    )
    return _read_rewritten_tables(
        spark, output_dir, "row_key", "family", "qualifier", "version", "value"
    )


def rekey_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tables with each row rekeyed by its current record, and return the result."""
    output_dir = Workspace(spark).path("rekeyed")
    rewrites.rekey_tables(
        spark, _get_cell_table_paths(data_dir), "json_cells", *RECORD_COLUMN, output_dir
    )
    return _read_rewritten_tables(
        spark,
        output_dir,
        "row_key",
        "old_key",
        "family",
        "qualifier",
        "version",
        "value",
    )


def _get_cell_table_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in _CELL_TABLES}


def _read_rewritten_tables(
    spark: SparkSession, output_dir: str, *columns: str
) -> DataFrame:
    return hex_encode_keys(
        union_with_table_name(
            {
                name: spark.read.parquet(f"{output_dir}/{name}").select(*columns)
                for name in _CELL_TABLES
            }
        )
    )


def _run_flatten_job(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    workspace = Workspace(spark)
    rejects_path = workspace.path("rejects")
    target_path = workspace.path("flat")
    flattening.flatten_table(
        spark,
        table_path(data_dir, "json_cells"),
        *RECORD_COLUMN,
        target_path,
        rejects_path,
    )
    return rejects_path, target_path
