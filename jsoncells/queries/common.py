"""Shared constants and helpers for the built-in queries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from jsoncells.functions.keys import hex_key
from jsoncells.operators import versions
from jsoncells.sources.datasets import read_table
from jsoncells.sources.tables import CellTable, spread
from jsoncells.workspace import Workspace

FAMILY = "data"
RECORD_COLUMN = (FAMILY, "json")
# 2024-02-01 00:00 UTC, in microseconds since the Unix epoch.
START_OF_FEBRUARY = 1_706_745_600_000_000


def hex_encode_keys(df: DataFrame) -> DataFrame:
    """Encode binary key columns as lowercase hex strings."""
    return df.selectExpr(
        *(
            (
                f"{hex_key(field.name)} AS {field.name}"
                if field.dataType == BinaryType()
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a leading ``table_name`` column."""
    labeled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def read_record_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all writes to the import table's record column."""
    return versions.get_column_writes(
        read_table(spark, data_dir, "json_cells"), *RECORD_COLUMN
    )


def read_records_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_record_writes``, but partitioned for queries that parse before their first shuffle."""
    return spread(read_record_writes(spark, data_dir))


def read_lines_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming lines, partitioned for queries that parse before their first shuffle."""
    return spread(read_table(spark, data_dir, "feed_lines"))


def read_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current cells of the import table's record column."""
    return versions.get_current_values(read_record_writes(spark, data_dir))


def read_flat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current cells of the flattened table's ``data`` column family."""
    return versions.current_cells(
        versions.filter_by_family(read_table(spark, data_dir, "flat_cells"), FAMILY)
    )


def copy_table_to_workspace(
    workspace: Workspace, data_dir: str, table_name: str
) -> str:
    """Copy a cell table, including all versions, into the workspace and return the copy's path."""
    table_copy = CellTable(workspace.spark, workspace.path(table_name))
    table_copy.append(read_table(workspace.spark, data_dir, table_name))
    return table_copy.path


def read_current_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a stored table's current cells as ``row_key, family, qualifier, value``."""
    return hex_encode_keys(CellTable(spark, table_path).current().drop("version"))


def read_routed_cells(spark: SparkSession, info_path: str, link_path: str) -> DataFrame:
    """Union the current cells of both routed tables, adding a leading ``route`` column."""
    return (
        read_current_cells(spark, info_path)
        .selectExpr("'info' AS route", "*")
        .unionByName(
            read_current_cells(spark, link_path).selectExpr("'link' AS route", "*")
        )
    )
