"""Operators for the nested arrays and objects that top-level flattening leaves as text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text, json_tree
from jsoncells.functions.batched import map_values
from jsoncells.operators.joins import salted_join, semi_join
from jsoncells.operators.records import get_current_fields, parse_records
from jsoncells.operators.versions import get_latest_by_key
from jsoncells.workspace import checkpoint

_LEAVES_TYPE = pa.list_(pa.struct([("below", pa.string()), ("leaf", pa.string())]))


def flatten_nested(df: DataFrame) -> DataFrame:
    """Return ``row_key, path, json_type, value`` for every leaf of every record; paths are JSON Pointers.

    Scalars and flat arrays are handled natively in Spark. Records with deeper nesting are selected in a
    second scan, and only their nested members are sent to Python.
    """
    is_nested = json_text.is_nested("item")
    elements = f"CASE WHEN startswith(item, '[') THEN {json_text.flat_array_elements('item')} END"
    flat_leaves = (
        _members(df)
        .where(f"NOT {is_nested}")
        .selectExpr("*", f"posexplode_outer({elements}) AS (place, element)")
        .selectExpr(
            "row_key",
            "concat_ws('/', path, place) AS path",
            "nvl2(place, element, item) AS leaf",
        )
    )
    nested_leaves = (
        _members(df.where(json_text.has_nested_member("value")))
        .where(is_nested)
        .select(
            "row_key",
            "path",
            F.inline_outer(map_values(json_tree.leaves, "item", _LEAVES_TYPE)),
        )
        .selectExpr("row_key", "concat(path, below) AS path", "leaf")
    )
    return flat_leaves.union(nested_leaves).selectExpr(
        "row_key",
        "path",
        f"{json_text.json_type('leaf')} AS json_type",
        f"{json_text.to_cell_text('leaf')} AS value",
    )


def equivalent_records(writes: DataFrame) -> DataFrame:
    """Return ``row_key, keep_key, group_size`` for rows whose current record duplicates another row's.

    Key order, whitespace and the representation of escapes and numbers are ignored at every depth.
    ``keep_key`` is the smallest key in the group. Equal records have the same top-level keys and strings,
    so a hash of those is compared first. Only records with matching hashes are shuffled and compared in Python.
    """
    field_hashes = f"transform(map_entries(fields), e -> xxhash64(e.key, {json_text.as_string('e.value')}))"
    hashed = parse_records(writes).selectExpr(
        "row_key",
        "version",
        f"CASE WHEN error IS NULL THEN xxhash64(sort_array({field_hashes})) END AS digest",
    )
    candidates = checkpoint(
        _find_duplicate_groups(get_latest_by_key(hashed, ["row_key"])).select(
            "row_key", "version"
        )
    )
    candidate_records = get_latest_by_key(semi_join(writes, candidates), ["row_key"])
    digest = map_values(
        json_tree.value_digest, F.expr(json_text.mark_strings("value")), pa.binary()
    )
    return _find_duplicate_groups(
        candidate_records.select("row_key", digest.alias("digest"))
    )


def count_by_array_field(
    writes: DataFrame, field: str = "tags", author_field: str = "author"
) -> DataFrame:
    """Return ``tag, n_records, n_authors`` for each string in an array field of the current records."""
    current = get_current_fields(writes, {"items": field, "author": author_field})
    tags = current.selectExpr(
        f"{json_text.as_string('author')} AS author",
        f"explode(array_distinct({json_text.array_elements('items')})) AS item",
    ).where(json_text.is_string("item"))
    counts = tags.groupBy("item").agg(
        F.expr("count(*) AS n_records"), F.expr("count(DISTINCT author) AS n_authors")
    )
    return counts.selectExpr(
        f"{json_text.as_string('item')} AS tag", "n_records", "n_authors"
    )


def _members(df: DataFrame) -> DataFrame:
    members = parse_records(df).selectExpr("row_key", "explode(fields) AS (name, item)")
    path_segment = (
        f"replace(replace({json_text.as_string('name')}, '~', '~0'), '/', '~1')"
    )
    return members.selectExpr("row_key", f"concat('/', {path_segment}) AS path", "item")


def _find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return the rows with a duplicate ``digest``, replacing that column with ``keep_key, group_size``."""
    df = checkpoint(df).where("digest IS NOT NULL")
    groups = df.groupBy("digest").agg(
        F.expr("min(row_key) AS keep_key"), F.expr("count(*) AS group_size")
    )
    return salted_join(df, groups.where("group_size > 1"), ["digest"]).drop("digest")
