"""Reassemble cells into rows: filter them, pivot them to wide format, or serialize them as JSON."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsoncells.operators.counts import count_by_key
from jsoncells.operators.flatten import LINK
from jsoncells.operators.joins import SaltingPlan
from jsoncells.operators.versions import CELL_KEY, current_cells, get_latest_by_key


@dataclass(frozen=True)
class HasCell:
    """Condition matching rows that have this cell, with exactly ``value`` if one is given."""

    family: str
    qualifier: str
    value: str | None = None


@dataclass(frozen=True)
class LacksCell(HasCell):
    """The negation of ``HasCell``."""


def select_rows(writes: DataFrame, conditions: Sequence[HasCell]) -> DataFrame:
    """Return all current cells of the rows that meet every condition.

    Conditions are evaluated only on the columns they reference, so that filter can be pushed down to the scan.
    """
    if not conditions:
        return current_cells(writes)
    scan_filter = F.lit(False)
    matches_all = F.lit(True)
    for condition in conditions:
        is_target = (F.col("family") == condition.family) & (
            F.col("qualifier") == condition.qualifier
        )
        has_match = F.bool_or(
            is_target
            if condition.value is None
            else is_target & (F.col("value") == condition.value)
        )
        scan_filter |= is_target
        matches_all &= ~has_match if isinstance(condition, LacksCell) else has_match
    evaluated = (
        current_cells(writes.where(scan_filter))
        .groupBy("row_key")
        .agg(matches_all.alias("meets"))
    )
    # If every condition is negated, a row with none of the referenced columns also matches.
    if all(isinstance(condition, LacksCell) for condition in conditions):
        keys = evaluated.where("NOT meets")
        how = "left_anti"
    else:
        keys, how = evaluated.where("meets"), "left_semi"
    return SaltingPlan(writes, ["row_key"]).join(current_cells(writes), keys, how)


def rejoin_info_link(
    info: DataFrame,
    link: DataFrame,
    info_fields: Sequence[str] = ("author", "title", "posted"),
    link_field: str = LINK,
) -> DataFrame:
    """Combine one family's writes from the info and link tables into one wide row per key.

    ``other_fields`` lists the row's remaining info qualifiers. A misrouted cell does not populate its field's column.
    """
    columns = ("row_key", "qualifier", "value", "version")
    writes = info.selectExpr(*columns, "true AS in_info").unionByName(
        link.selectExpr(*columns, "false AS in_info")
    )
    cells = get_latest_by_key(writes, ["row_key", "qualifier", "in_info"]).where(
        "value IS NOT NULL"
    )
    in_info = F.col("in_info")
    qualifier = F.col("qualifier")
    other_fields = F.collect_list(
        F.when(in_info & ~qualifier.isin(*info_fields), qualifier)
    )
    return cells.groupBy("row_key").agg(
        *(
            _max_value_where(in_info & (qualifier == name)).alias(name)
            for name in info_fields
        ),
        _max_value_where(~in_info & (qualifier == link_field)).alias(link_field),
        F.sort_array(other_fields).alias("other_fields"),
    )


def pivot_wide(writes: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Pivot one family to a column per common field, collecting all other cells in the ``rare_fields`` map.

    A field is common if at least ``min_share`` of the current rows have it, so the column count is bounded by
    the average cells per row divided by that share. Column names are sanitized and made unique; each
    column's metadata holds its original ``qualifier``.
    """
    if min_share <= 0:
        raise ValueError("the share must be positive")
    live_cells = get_latest_by_key(
        writes.selectExpr(*CELL_KEY, "version", "value IS NOT NULL AS present"),
        CELL_KEY,
    ).where("present")
    n_rows = live_cells.selectExpr("count(DISTINCT row_key)").scalar()
    field_counts = (
        count_by_key(live_cells, "qualifier")
        .where(F.col("n") >= min_share * n_rows)
        .collect()
    )
    common_fields = [
        name
        for name, _ in sorted(field_counts, key=lambda row: (-row.n, row.qualifier))
    ]
    qualifier = F.col("qualifier")
    pivot_cols = [
        _max_value_where(qualifier == name).alias(column, metadata={"qualifier": name})
        for name, column in zip(
            common_fields,
            _make_unique_column_names(common_fields, taken={"row_key", "rare_fields"}),
        )
    ]
    rare_fields = _collect_map(~qualifier.isin(common_fields)).alias("rare_fields")
    return current_cells(writes).groupBy("row_key").agg(*pivot_cols, rare_fields)


def to_json_lines(cells: DataFrame) -> DataFrame:
    """Serialize each row's cells in one family as a JSON object of strings, returning ``row_key, n_fields, line``."""
    line = F.to_json(_collect_map(F.lit(True)))
    # JSON allows these characters unescaped, but some tools treat them as line terminators.
    for separator in "\u0085\u2028\u2029":
        line = F.replace(line, F.lit(separator), F.lit(f"\\u{ord(separator):04x}"))
    return cells.groupBy("row_key").agg(
        F.expr("count(*) AS n_fields"), line.alias("line")
    )


def _max_value_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.expr("value")))


def _collect_map(condition: Column) -> Column:
    entries = F.collect_list(F.when(condition, F.expr("struct(qualifier, value)")))
    return F.map_from_entries(F.sort_array(entries))


def _make_unique_column_names(qualifiers: Sequence[str], taken: set[str]) -> list[str]:
    names: list[str] = []
    for qualifier in qualifiers:
        base_name = re.sub(r"[^a-z0-9]+", "_", qualifier.lower()).strip("_") or "field"
        name, suffix = base_name, 1
        while name in taken or name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names.append(name)
    return names
