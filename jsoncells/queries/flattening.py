"""Queries that flatten and route stored records, as individual steps and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.functions import json_text
from jsoncells.operators import flatten, nested, records
from jsoncells.plans import flattening, incremental
from jsoncells.queries.common import (
    FAMILY,
    RECORD_COLUMN,
    START_OF_FEBRUARY,
    read_current_records,
    read_current_cells,
    read_routed_cells,
    hex_encode_keys,
    copy_table_to_workspace,
)
from jsoncells.sources.datasets import read_table, table_path
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import CellTable, RoutedTables
from jsoncells.workspace import Workspace, cached

_LINK_ROUTE = {"link": flatten.LINK}


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's field names, or an ``error`` if it cannot be parsed as a record."""
    parsed_df = records.parse_records(read_current_records(spark, data_dir))
    return hex_encode_keys(
        parsed_df.selectExpr(
            "row_key", f"{json_text.field_names('fields')} AS fields", "error"
        )
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that are valid for flattening."""
    validated_df = records.mark_unflattenable(
        records.parse_records(read_current_records(spark, data_dir))
    )
    return hex_encode_keys(
        records.filter_valid_rows(validated_df).selectExpr("row_key", "value")
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows rejected by counting, flattening or strict routing, with the reasons."""
    rejects_path = Workspace(spark).path("rejects")
    flattening.list_rejects(
        spark, table_path(data_dir, "json_cells"), *RECORD_COLUMN, rejects_path
    )
    return hex_encode_keys(Snapshots(spark, rejects_path).read())


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records into cells without writing them."""
    return hex_encode_keys(
        _cells(
            flattening.validate_for_flattening(read_current_records(spark, data_dir))
        )
    )


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened cells, each labeled with its target table."""
    return flatten.route_cells(flatten_fields(spark, data_dir), _LINK_ROUTE)


def write_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the routed cells to two new tables with a single source scan, and read both back."""
    workspace = Workspace(spark)
    targets = {
        route: CellTable(spark, workspace.path(route))
        for route in (flatten.INFO, flatten.LINK)
    }
    with cached(
        flattening.validate_for_flattening(read_current_records(spark, data_dir))
    ) as validated_df:
        flattening.write_routes(
            flatten.route_cells(_cells(validated_df), _LINK_ROUTE), targets
        )
    return read_routed_cells(
        spark, targets[flatten.INFO].path, targets[flatten.LINK].path
    )


def flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records into a new table so each field can be read independently."""
    workspace = Workspace(spark)
    return _flatten_and_read_back(
        workspace, table_path(data_dir, "json_cells"), workspace.path("flat")
    )


def flatten_into_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten into the existing flattened table, preserving its other cells, and return all current cells."""
    workspace = Workspace(spark)
    return _flatten_and_read_back(
        workspace,
        table_path(data_dir, "json_cells"),
        copy_table_to_workspace(workspace, data_dir, "flat_cells"),
    )


def flatten_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records into their source table, alongside the raw JSON, and return all current cells."""
    workspace = Workspace(spark)
    table = copy_table_to_workspace(workspace, data_dir, "json_cells")
    return _flatten_and_read_back(workspace, table, table)


def flatten_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten links into the existing link table and other fields into the info table, and read both back."""
    workspace = Workspace(spark)
    info_path, link_path = (
        copy_table_to_workspace(workspace, data_dir, name)
        for name in ("info_cells", "link_cells")
    )
    source_path = table_path(data_dir, "json_cells")
    flattening.flatten_and_route(
        spark,
        source_path,
        *RECORD_COLUMN,
        info_path,
        link_path,
        workspace.path("rejects"),
    )
    return read_routed_cells(spark, info_path, link_path)


def flatten_and_route_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route into new tables; only records that populate both count as valid, as flagged by ``row_valid``."""
    workspace = Workspace(spark)
    info_path, link_path, rejects_path = (
        workspace.path(name) for name in ("info", "link", "rejects")
    )
    source_path = table_path(data_dir, "json_cells")
    flattening.flatten_and_route(
        spark,
        source_path,
        *RECORD_COLUMN,
        info_path,
        link_path,
        rejects_path,
        require_all_routes=True,
    )
    errors_df = hex_encode_keys(
        Snapshots(spark, rejects_path).read().selectExpr("row_key", "error")
    )
    cells_df = read_routed_cells(spark, info_path, link_path)
    return cells_df.join(errors_df, "row_key", "left").selectExpr(
        *cells_df.columns, "error IS NULL AS row_valid"
    )


def route_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records into the tables specified by the routing rules, and read them back."""
    workspace = Workspace(spark)
    source_path = table_path(data_dir, "json_cells")
    rules_df = read_table(spark, data_dir, "field_routes")
    target_dir = workspace.path("routes")
    flattening.route_by_rules(
        spark,
        source_path,
        *RECORD_COLUMN,
        rules_df,
        target_dir,
        workspace.path("rejects"),
    )
    return hex_encode_keys(RoutedTables(spark, target_dir).current().drop("version"))


def incremental_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten January's records, apply later writes incrementally, and return the resulting changes."""
    workspace = Workspace(spark)
    job_args = (
        spark,
        table_path(data_dir, "json_cells"),
        *RECORD_COLUMN,
        workspace.path("flat"),
        workspace.path("state"),
    )
    incremental.incremental_flatten(*job_args, up_to=START_OF_FEBRUARY)
    return hex_encode_keys(incremental.incremental_flatten(*job_args).drop("family"))


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leaf value in the stored records, at any depth, with its path and type."""
    return hex_encode_keys(nested.flatten_nested(read_current_records(spark, data_dir)))


def _cells(validated_df: DataFrame) -> DataFrame:
    return flatten.flatten_fields(records.filter_valid_rows(validated_df), FAMILY)


def _flatten_and_read_back(
    workspace: Workspace, source_path: str, target_path: str
) -> DataFrame:
    flattening.flatten_table(
        workspace.spark,
        source_path,
        *RECORD_COLUMN,
        target_path,
        workspace.path("rejects"),
    )
    return read_current_cells(workspace.spark, target_path)
