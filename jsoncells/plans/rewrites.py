"""Jobs that rewrite an import table and all its derived tables, keeping their row keys consistent.

Each job takes a mapping of names to tables, where ``source`` names the table that holds the records.
Output tables are written under the same names in a new ``target_dir``; input tables are not modified.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jsoncells.functions.keys import content_key
from jsoncells.operators import records, versions
from jsoncells.operators.joins import broadcast_or_salted_join, semi_join
from jsoncells.sources.tables import open_cell_table
from jsoncells.sources.text_files import fail_if_exists
from jsoncells.workspace import checkpoint

log = logging.getLogger(__name__)

CHANGED_KEYS = "changed_keys"


@dataclass(frozen=True)
class EraseResult:
    """Counts of row keys and distinct writes removed from a table."""

    n_keys: int
    n_writes: int


@dataclass(frozen=True)
class RekeyResult:
    """Counts of a table's rekeyed rows and of cells dropped because of key collisions."""

    n_moved_rows: int
    n_merged_cells: int


def erase_authors(
    spark: SparkSession,
    tables: Mapping[str, str],
    source: str,
    family: str,
    qualifier: str,
    authors: Collection[str],
    target_dir: str,
    field: str = "author",
) -> dict[str, EraseResult]:
    """Drop all writes for row keys that match one of ``authors`` in any version of any table.

    The author is read from the record's ``field`` in the source table, and from the cell with that
    qualifier in the other tables. All remaining writes are deduplicated and kept, including old versions.
    """
    fail_if_exists(spark, target_dir)
    cell_tables = {
        name: open_cell_table(spark, table) for name, table in tables.items()
    }
    parsed_df = records.parse_fields(
        cell_tables[source].column(family, qualifier), {"name": field}
    )
    author_dfs = [
        records.filter_and_decode_strings(parsed_df, ["name"]).select("row_key", "name")
    ]
    author_dfs += [
        table.column(family, field).drop("version")
        for name, table in cell_tables.items()
        if name != source
    ]
    erased_keys_df = checkpoint(
        reduce(DataFrame.union, author_dfs)
        .where(F.col("name").isin(list(authors)))
        .drop("name")
        .distinct()
    )
    report = {}
    for name, table in cell_tables.items():
        retained_df = broadcast_or_salted_join(
            table.writes(), erased_keys_df, ["row_key"], "left_anti"
        )
        retained_df.distinct().write.parquet(f"{target_dir}/{name}")
        erased_df = semi_join(table.writes().drop("value"), erased_keys_df).distinct()
        report[name] = EraseResult(
            *erased_df.selectExpr("count(DISTINCT row_key)", "count(*)").first()
        )
    log.info("erased: %s", report)
    return report


def rekey_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    source: str,
    family: str,
    qualifier: str,
    target_dir: str,
) -> dict[str, RekeyResult]:
    """Rekey each row's current cells by the hash of its latest record; rows with no record keep their key.

    Collisions are resolved by highest version, then smallest original key, which is stored with the cell
    as ``old_key``. The ``CHANGED_KEYS`` directory maps each changed ``old_key`` to its ``new_key``.
    """
    fail_if_exists(spark, target_dir)
    cell_tables = {
        name: open_cell_table(spark, table) for name, table in tables.items()
    }
    records_df = cell_tables[source].column(family, qualifier)
    hashed_df = records_df.selectExpr(
        "row_key AS old_key", f"{content_key('value')} AS new_key", "version"
    )
    key_mapping_df = (
        versions.get_latest_by_key(hashed_df, ["old_key"])
        .where("old_key != new_key")
        .drop("version")
    )
    key_mapping_df.write.parquet(f"{target_dir}/{CHANGED_KEYS}")
    key_mapping_df = spark.read.schema(key_mapping_df.schema).parquet(
        f"{target_dir}/{CHANGED_KEYS}"
    )
    report = {}
    for name, table in cell_tables.items():
        cells_df = table.resolve(table.writes()).withColumnRenamed("row_key", "old_key")
        observation = Observation()
        rekeyed_df = (
            broadcast_or_salted_join(cells_df, key_mapping_df, ["old_key"], "left")
            .groupBy(
                F.expr("coalesce(new_key, old_key) AS row_key"), "family", "qualifier"
            )
            .agg(
                F.expr("min(struct(~version AS age, old_key, value)) AS winner"),
                F.expr("count(*) - 1 AS n_lost"),
            )
            .observe(observation, F.expr("coalesce(sum(n_lost), 0) AS n_merged_cells"))
            .selectExpr(
                *versions.CELL_KEY,
                "winner.value",
                "~winner.age AS version",
                "winner.old_key",
            )
        )
        rekeyed_df.write.parquet(f"{target_dir}/{name}")
        changed_keys_df = semi_join(
            table.writes().selectExpr("row_key AS old_key"),
            key_mapping_df.select("old_key"),
        )
        report[name] = RekeyResult(
            changed_keys_df.distinct().count(), **observation.get
        )
    log.info("rekeyed: %s", report)
    return report
