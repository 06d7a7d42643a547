"""Flatten parsed records into cells and route the cells to their target tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.operators.joins import broadcast_or_salted_join

INFO = "info"
LINK = "link"


def flatten_fields(
    parsed: DataFrame, family: str, *extra_cols: str, without: str | None = None
) -> DataFrame:
    """Return one ``family`` cell per top-level field except ``without``, keyed by the record's row key.

    The ``extra_cols`` columns are copied to each cell.
    """
    members = parsed.selectExpr(
        "row_key", *extra_cols, "explode(fields) AS (name, item)"
    )
    if without is not None:
        members = members.where(F.col("name") != json_text.STRING_MARKER + without)
    return _cells(members, family, *extra_cols)


def flatten_field(parsed: DataFrame, family: str, field: str) -> DataFrame:
    """Like ``flatten_fields`` for a single field, using a map lookup instead of exploding every field."""
    map_key = json_text.STRING_MARKER + field
    members = parsed.select(
        "row_key", F.lit(map_key).alias("name"), F.col("fields")[map_key].alias("item")
    )
    return _cells(members.where("item IS NOT NULL"), family)


def route_cells(
    cells: DataFrame, routes: Mapping[str, str], default: str = INFO
) -> DataFrame:
    """Add ``route`` by exact qualifier lookup in ``routes``, falling back to ``default``."""
    route = F.lit(default)
    for qualifier, route_name in routes.items():
        route = F.when(F.col("qualifier") == qualifier, route_name).otherwise(route)
    return cells.select(route.alias("route"), "*")


def route_by_rules(
    cells: DataFrame, rules: DataFrame, default: str = INFO
) -> DataFrame:
    """Like ``route_cells``, using a ``qualifier, route`` lookup table with one rule per qualifier."""
    routed = broadcast_or_salted_join(
        cells, rules.selectExpr("qualifier", "route"), ["qualifier"], "left"
    )
    return routed.fillna({"route": default})


def mark_missing_route(validated: DataFrame, link_field: str = LINK) -> DataFrame:
    """Set ``error`` to ``missing_route`` for valid records that lack the link field or have no other field."""
    has_both_routes = _has_field(link_field) & F.expr("size(fields) > 1")
    return validated.withColumn(
        "error", F.coalesce("error", F.when(~has_both_routes, "missing_route"))
    )


def is_missing_only_link(link_field: str = LINK) -> Column:
    """Match ``mark_missing_route`` rejects that lack only the link. Their info cells are still written."""
    return F.expr("error = 'missing_route'") & ~_has_field(link_field)


def _cells(members: DataFrame, family: str, *extra_cols: str) -> DataFrame:
    return members.withColumn("family", F.lit(family)).selectExpr(
        "row_key",
        "family",
        f"{json_text.as_string('name')} AS qualifier",
        f"{json_text.to_cell_text('item')} AS value",
        *extra_cols,
    )


def _has_field(name: str) -> Column:
    return F.map_contains_key("fields", json_text.STRING_MARKER + name)
