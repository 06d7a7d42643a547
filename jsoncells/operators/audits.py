"""Consistency checks within and across stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.functions.keys import content_key
from jsoncells.operators.flatten import LINK
from jsoncells.operators.joins import salted_join
from jsoncells.operators.records import mark_unflattenable, parse_records
from jsoncells.operators.versions import CELL_KEY, current_cells, get_latest_by_key
from jsoncells.workspace import checkpoint


def compute_column_storage_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return cell counts, version counts, and bytes of current and outdated values per table and column.

    Deleted cells are excluded from the cell count, but their versions, including the tombstone, still
    count towards storage.
    """
    write_sizes = (
        writes.selectExpr(
            *CELL_KEY, "version", "octet_length(value) AS size"
        ).withColumn("table_name", F.lit(name))
        for name, writes in tables.items()
    )
    cell_stats = (
        reduce(DataFrame.unionByName, write_sizes)
        .distinct()
        .groupBy("table_name", *CELL_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max_by(size, version) AS newest"),
            F.expr("sum(size) AS total"),
        )
    )
    return cell_stats.groupBy("table_name", "family", "qualifier").agg(
        F.expr("count(newest) AS n_cells"),
        F.expr("sum(n) AS n_versions"),
        F.expr("sum(coalesce(newest, 0)) AS current_bytes"),
        F.expr("sum(coalesce(total - newest, total, 0)) AS outdated_bytes"),
        F.expr("max(n) AS max_versions"),
    )


def audit_content_keys(column_writes: DataFrame) -> DataFrame:
    """Return the rows whose key does not match the hash of their current value.

    ``was_edited`` is true if an older value matched the key, and ``has_twin`` if the current value is
    also stored under its correct key.
    """
    row_hashes = checkpoint(
        column_writes.selectExpr(
            "row_key", "version", f"{content_key('value')} AS hash"
        )
        .groupBy("row_key")
        .agg(
            F.expr("max_by(hash, version) AS content_key"),
            F.expr("bool_or(hash = row_key) AS was_edited"),
        )
    )
    valid_keys = row_hashes.where("row_key = content_key").selectExpr(
        "content_key", "true AS twin"
    )
    return salted_join(
        row_hashes.where("row_key != content_key"), valid_keys, ["content_key"], "left"
    ).selectExpr("row_key", "content_key", "was_edited", "twin IS NOT NULL AS has_twin")


def reconcile_flat_table(values: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Compare the ``stored_cells`` of one column family with the result of re-flattening ``values``, per row."""
    # A rejected record produces one row with a null qualifier, which preserves its rejected flag through the join.
    expected_cells = (
        mark_unflattenable(parse_records(values))
        .selectExpr(
            "row_key",
            "error IS NOT NULL AS rejected",
            "explode_outer(CASE WHEN error IS NULL THEN fields END) AS (name, item)",
        )
        .selectExpr(
            "row_key",
            "rejected",
            f"{json_text.as_string('name')} AS qualifier",
            f"{json_text.to_cell_text('item')} AS expected",
        )
    )
    comparison_counts = (
        expected_cells.join(
            stored_cells.selectExpr("row_key", "qualifier", "value"),
            ["row_key", "qualifier"],
            "full",
        )
        .groupBy("row_key")
        .agg(
            F.expr("bool_or(rejected) AS rejected"),
            F.expr("count_if(expected = value) AS n_equal"),
            F.expr("count_if(expected != value) AS n_different"),
            F.expr("count_if(expected IS NOT NULL AND value IS NULL) AS n_missing"),
            F.expr("count_if(expected IS NULL AND value IS NOT NULL) AS n_extra"),
        )
    )
    status_expr = """CASE
        WHEN rejected IS NULL THEN 'orphan'
        WHEN rejected THEN 'rejected'
        WHEN n_equal + n_different + n_extra = 0 THEN 'not_flattened'
        WHEN n_different + n_missing + n_extra = 0 THEN 'in_step'
        ELSE 'stale' END AS status"""
    rows_with_cells = comparison_counts.where(
        "n_equal + n_different + n_missing + n_extra > 0"
    )
    return rows_with_cells.selectExpr(
        "row_key", status_expr, "n_equal", "n_different", "n_missing", "n_extra"
    )


def audit_routed_tables(
    info_writes: DataFrame, link_writes: DataFrame, link_field: str = LINK
) -> DataFrame:
    """Return ``row_key, problem, n_cells`` for rows that exist in only one table or have cells in the wrong one."""
    columns = ("row_key", "qualifier", "version", "value IS NOT NULL AS present")
    tagged_writes = info_writes.selectExpr(*columns, "false AS in_link").unionByName(
        link_writes.selectExpr(*columns, "true AS in_link")
    )
    cell_counts = (
        get_latest_by_key(tagged_writes, ["row_key", "qualifier", "in_link"])
        .where("present")
        .withColumn("is_link", F.col("qualifier") == link_field)
        .groupBy("row_key")
        .agg(
            F.expr("count_if(NOT is_link AND NOT in_link) AS info"),
            F.expr("count_if(is_link AND in_link) AS link"),
            F.expr("count_if(is_link AND NOT in_link) AS link_in_info"),
            F.expr("count_if(NOT is_link AND in_link) AS info_in_link"),
        )
    )
    problems_expr = """stack(4,
        'no_link', if(link = 0, info, 0),
        'no_info', if(info = 0, link, 0),
        'link_in_info', link_in_info,
        'info_in_link', info_in_link) AS (problem, n_cells)"""
    return cell_counts.selectExpr("row_key", problems_expr).where("n_cells > 0")


def diff_cells(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return the cells that differ between two sets of current cells, with ``old_value`` and ``new_value``.

    The value is null on the side where the cell is missing.
    """
    joined = old_cells.selectExpr(*CELL_KEY, "value AS old_value").join(
        new_cells.selectExpr(*CELL_KEY, "value AS new_value"), list(CELL_KEY), "full"
    )
    return joined.where("old_value IS DISTINCT FROM new_value")


def diff_flat_and_routed(
    flat_writes: DataFrame,
    info_writes: DataFrame,
    link_writes: DataFrame,
    link_field: str = LINK,
) -> DataFrame:
    """Compare the current cells of a flat table with those of the two routed tables that together should match it."""
    is_link = F.col("qualifier") == link_field
    routed_writes = info_writes.where(~is_link).unionByName(link_writes.where(is_link))
    return diff_cells(
        current_cells(flat_writes), current_cells(routed_writes)
    ).selectExpr(
        *CELL_KEY,
        """CASE WHEN new_value IS NULL THEN 'flat_only'
            WHEN old_value IS NULL THEN 'routed_only' ELSE 'changed' END AS difference""",
        "old_value AS flat_value",
        "new_value AS routed_value",
    )
