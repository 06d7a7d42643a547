"""Incremental jobs that process only the rows written since their last run.

Each ends by publishing a snapshot numbered with its high-water mark, the highest source version processed.
They assume that source versions increase monotonically, as they do with the import job, and that the
source has no concurrent writes. For writes that arrive out of order, use ``jsoncells.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.operators import flatten, records, versions
from jsoncells.operators.audits import diff_cells
from jsoncells.operators.counts import count_gains_and_losses
from jsoncells.operators.joins import semi_join
from jsoncells.plans.flattening import validate_for_flattening
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import KeyedTable, open_cell_table, create_empty_df
from jsoncells.workspace import cached

_CHANGE_TYPE_EXPR = "CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END"


def incremental_flatten(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    target: str,
    state_dir: str,
    up_to: int | None = None,
) -> DataFrame:
    """Incrementally sync one family of ``target`` with a column's flattened records, including deletes.

    Returns the changed cells as ``insert``, ``update`` or ``delete`` with their old and new values, and
    publishes them to the change log in ``state_dir/changes``. The high-water mark is advanced last and
    changes are computed against the target's current state, so an interrupted run can safely be retried.
    """
    high_water_mark = Snapshots(spark, f"{state_dir}/mark")
    target_table = open_cell_table(spark, target)
    column_writes = versions.filter_as_of(
        open_cell_table(spark, table).column(family, qualifier), up_to
    )
    with cached(
        versions.get_latest_by_key(
            versions.filter_after(column_writes, high_water_mark.number()), ["row_key"]
        )
    ) as updates:
        max_version = _get_max_version(updates)
        valid_updates = records.filter_valid_rows(
            validate_for_flattening(updates.where("value IS NOT NULL"))
        )
        existing_cells = _resolve_written_rows(
            updates,
            target_table,
            versions.filter_by_family(target_table.writes(missing_ok=True), family),
        )
        changes = diff_cells(
            existing_cells, flatten.flatten_fields(valid_updates, family)
        ).selectExpr(
            *versions.CELL_KEY,
            f"{_CHANGE_TYPE_EXPR} AS change",
            "old_value",
            "new_value",
        )
        if max_version is None:
            return changes.limit(0)
        changes = Snapshots(spark, f"{state_dir}/changes").publish(changes)
    target_table.upsert(changes.withColumnRenamed("new_value", "value"))
    high_water_mark.publish(spark.sql(f"SELECT {max_version}L AS version"), max_version)
    return changes


def refresh_counts(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    state_dir: str,
    field: str = "author",
    up_to: int | None = None,
) -> DataFrame:
    """Incrementally update the counts by ``field`` stored in ``state_dir``.

    Returns ``key, n_before, n_gained, n_lost, n_after`` for every previously or currently counted key.
    Only rows written since the last run are parsed. Their previous keys are looked up in a narrow
    state table, so the source may be compacted between runs.
    """
    count_snapshots = Snapshots(spark, f"{state_dir}/counts")
    state_table = KeyedTable(
        spark,
        f"{state_dir}/ledger",
        "row_key binary, key string, version bigint",
        ["row_key"],
    )
    last_version = count_snapshots.number()
    column_writes = versions.filter_as_of(
        open_cell_table(spark, table).column(family, qualifier), up_to
    )
    extracted = records.get_current_fields(
        versions.filter_after(column_writes, last_version), {"key": field}
    )
    with cached(
        extracted.withColumn("key", F.expr(json_text.as_string("key")))
    ) as updates:
        max_version = _get_max_version(updates)
        if last_version is None:
            previous_counts, previous_keys = create_empty_df(
                spark, "key string, n_before bigint"
            ), create_empty_df(spark, state_table.schema)
        else:
            previous_counts = (
                count_snapshots.read()
                .where("n_after > 0")
                .selectExpr("key", "n_after AS n_before")
            )
            previous_keys = _resolve_written_rows(
                updates,
                state_table,
                versions.filter_as_of(state_table.writes(), last_version),
            )
        key_changes = updates.selectExpr("row_key", "key AS new_key").join(
            previous_keys.selectExpr("row_key", "key AS old_key"), "row_key", "left"
        )
        updated_counts = (
            previous_counts.join(count_gains_and_losses(key_changes), "key", "full")
            .fillna(0)
            .selectExpr("*", "n_before + n_gained - n_lost AS n_after")
        )
        if max_version is None:
            return updated_counts
        state_table.append(updates)
        return count_snapshots.publish(updated_counts, max_version)


def _resolve_written_rows(
    updates: DataFrame, table: KeyedTable, writes: DataFrame
) -> DataFrame:
    """Return a table's state for the row keys in ``updates``, filtering ``writes`` before resolving versions."""
    return table.resolve(
        semi_join(writes, updates.select("row_key")) if table.exists() else writes
    )


def _get_max_version(df: DataFrame) -> int | None:
    return df.selectExpr("max(version)").first()[0]
