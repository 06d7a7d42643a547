"""Jobs that repair the data quality issues found by the audits.

They append new versions and never rewrite files, so ``roll_back`` can undo any of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.operators import versions
from jsoncells.operators.audits import diff_cells
from jsoncells.operators.flatten import LINK
from jsoncells.operators.keys import to_column_cells
from jsoncells.operators.nested import equivalent_records
from jsoncells.sources.tables import open_cell_table
from jsoncells.workspace import checkpoint


def roll_back(spark: SparkSession, table: str, version: int) -> None:
    """Restore a table to its state as of ``version`` by upserting only the cells that differ."""
    cell_table = open_cell_table(spark, table)
    writes = cell_table.writes()
    changes = diff_cells(
        cell_table.resolve(writes),
        cell_table.resolve(versions.filter_as_of(writes, version)),
    )
    cell_table.upsert(changes.withColumnRenamed("new_value", "value"))


def drop_equivalent_records(
    spark: SparkSession, table: str, family: str, qualifier: str
) -> None:
    """Deduplicate a column's records that differ only in serialization, keeping the one with the smallest row key."""
    cell_table = open_cell_table(spark, table)
    duplicates = equivalent_records(cell_table.column(family, qualifier)).where(
        "row_key != keep_key"
    )
    cell_table.upsert(to_column_cells(_to_tombstones(duplicates), family, qualifier))


def move_misrouted_cells(
    spark: SparkSession, info: str, link: str, family: str, link_field: str = LINK
) -> None:
    """Move misrouted cells between the ``info`` and ``link`` tables so that each is in the correct one.

    If the target has a write or tombstone for the cell at the same or a higher version, the misrouted cell
    is only deleted. Cells are copied before they are deleted, so a failure in between loses no data.
    """
    is_link = F.col("qualifier") == link_field
    for source_path, target_path, is_misrouted in (
        (info, link, is_link),
        (link, info, ~is_link),
    ):
        source = open_cell_table(spark, source_path)
        target = open_cell_table(spark, target_path)
        misrouted = checkpoint(
            source.resolve(
                versions.filter_by_family(source.writes(), family).where(is_misrouted)
            )
        )
        target_latest = versions.get_latest_by_key(
            versions.filter_by_family(target.writes(), family).where(is_misrouted),
            versions.CELL_KEY,
        )
        target_versions = target_latest.selectExpr(
            *versions.CELL_KEY, "version AS rival_version"
        )
        joined = misrouted.join(target_versions, list(versions.CELL_KEY), "left")
        target.upsert(joined.where("rival_version IS NULL OR rival_version < version"))
        source.upsert(_to_tombstones(misrouted))


def _to_tombstones(df: DataFrame) -> DataFrame:
    return df.withColumn("value", F.expr("string(NULL)"))
