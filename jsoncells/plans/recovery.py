"""Jobs that replay rejected rows and repair cells corrupted by an earlier run."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import repair
from jsoncells.operators.flatten import flatten_fields
from jsoncells.operators.records import filter_valid_rows
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import CellTable, open_cell_table
from jsoncells.workspace import checkpoint


def replay_null_rejects(
    spark: SparkSession, rejects_path: str, target: str, family: str
) -> DataFrame:
    """Write the non-null fields of records that a flatten run rejected for containing a null.

    Returns the recovered cells. Only unrecovered rows remain at ``rejects_path``.
    """
    reject_snapshots = Snapshots(spark, rejects_path)
    revalidated_df = repair.revalidate_ignoring_nulls(
        reject_snapshots.read().where("error = 'null_value'")
    )
    return _write_recovered_rows(
        revalidated_df, reject_snapshots, open_cell_table(spark, target), family
    )


def replay_malformed_rejects(
    spark: SparkSession, rejects_path: str, target: str, family: str
) -> DataFrame:
    """Repair lines that a flatten run rejected as malformed and write their unambiguous fields.

    Returns the recovered cells with the ``repairs`` applied to each row. Only unrecovered rows
    remain at ``rejects_path``.
    """
    reject_snapshots = Snapshots(spark, rejects_path)
    return _write_recovered_rows(
        repair.repair_and_revalidate(reject_snapshots.read()),
        reject_snapshots,
        open_cell_table(spark, target),
        family,
        "repairs",
    )


def repair_escaped_cells(spark: SparkSession, table: str) -> DataFrame:
    r"""Decode cells stored with ``\xNN`` byte escapes, upsert them, and return them with ``old_value``."""
    cell_table = open_cell_table(spark, table)
    repaired_df = checkpoint(
        repair.unescape_cells(cell_table.resolve(cell_table.writes()))
    )
    cell_table.upsert(repaired_df)
    return repaired_df


def _write_recovered_rows(
    revalidated_df: DataFrame,
    reject_snapshots: Snapshots,
    target: CellTable,
    family: str,
    *extra_columns: str
) -> DataFrame:
    """Upsert recovered cells before removing their rows from the rejects, so an interruption loses no data."""
    recovered_df = checkpoint(
        filter_valid_rows(revalidated_df).selectExpr(
            "row_key", "fields", *extra_columns
        )
    )
    cells_df = flatten_fields(recovered_df, family, *extra_columns)
    target.upsert(cells_df)
    reject_snapshots.publish(
        reject_snapshots.read().join(recovered_df, "row_key", "left_anti")
    )
    return cells_df
