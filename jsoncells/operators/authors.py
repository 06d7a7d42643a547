"""Author-level reports."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.functions.batched import map_values
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import salted_join
from jsoncells.operators.ranking import with_position, with_running_total
from jsoncells.operators.records import get_current_string_fields
from jsoncells.workspace import checkpoint


def count_by_author(column_writes: DataFrame) -> DataFrame:
    """Count a column's current records per author, returning ``author, n``."""
    return count_by_key(get_current_string_fields(column_writes, ["author"]), "author")


def top_authors(counts: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` authors from ``count_by_author``, with their individual and cumulative share of all records."""
    counts = checkpoint(counts)
    sort_order = [F.desc("n"), "author"]
    running_window = Window.orderBy(*sort_order)
    ranked = (
        counts.orderBy(*sort_order)
        .limit(k)
        .withColumns(
            {
                "position": F.row_number().over(running_window),
                "through": F.sum("n").over(running_window),
            }
        )
        .withColumn("total", counts.selectExpr("sum(n)").scalar())
    )
    return ranked.selectExpr(
        "position",
        "author",
        "n",
        "n / total AS share",
        "through / total AS cumulative_share",
    )


def author_index(column_writes: DataFrame) -> DataFrame:
    """Return a sorted index of ``author, position, row_key, version``, numbering each author's records newest first."""
    indexed = with_position(
        get_current_string_fields(column_writes, ["author"]),
        [F.desc("version"), "row_key"],
        ["author"],
    )
    return indexed.selectExpr("author", "position", "row_key", "version")


def compute_balanced_splits(counts: DataFrame, n_ranges: int = 10) -> DataFrame:
    """Return the split keys that divide a table keyed by author into ``n_ranges`` balanced ranges.

    These are exact quantiles: running totals over ``count_by_author`` are cheap compared with the count itself.
    """
    running_totals = checkpoint(with_running_total(counts, "through", "n", ["author"]))
    split_bounds = running_totals.withColumn(
        "total", running_totals.selectExpr("max(through)").scalar()
    ).selectExpr(
        "author",
        f"int((through - n) * {n_ranges:d} div total) + 1 AS first_split",
        f"int(least(through * {n_ranges:d} div total, {n_ranges - 1:d})) AS last_split",
    )
    return split_bounds.where("first_split <= last_split").selectExpr(
        "explode(sequence(first_split, last_split)) AS split_no", "author AS split_key"
    )


def find_name_variants(counts: DataFrame) -> DataFrame:
    """Return the authors whose names differ only in case, surrounding whitespace or Unicode normalization form.

    ``preferred`` is the most frequent spelling. Names are normalized after aggregation, so only once each.
    """
    normalized_names = checkpoint(
        counts.withColumn("folded", map_values(_normalize_name, "author", pa.string()))
    )
    name_groups = normalized_names.groupBy("folded").agg(
        F.expr("count(*) AS spellings"),
        F.expr("sum(n) AS group_n"),
        F.expr("min(struct(-n, author)).author AS preferred"),
    )
    variants = salted_join(
        normalized_names, name_groups.where("spellings > 1"), ["folded"]
    )
    return variants.selectExpr("author", "folded", "n", "group_n", "preferred")


def build_author_profiles(authors: DataFrame, links: DataFrame) -> DataFrame:
    """Return each author's record counts, link count and most frequent link, from scans of an author and a link column."""
    posts = authors.selectExpr("row_key", "value AS author").join(
        links.selectExpr("row_key", "value AS link"), "row_key", "left"
    )
    return (
        count_by_key(posts, "author", "link")
        .groupBy("author")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(if(link IS NULL, n, 0)) AS n_without_link"),
            F.expr("count(link) AS n_links"),
            F.expr("min(if(link IS NULL, NULL, struct(-n, link))).link AS top_link"),
            F.expr("max(if(link IS NULL, 0, n)) AS top_link_n"),
        )
    )


def _normalize_name(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip(" \t\r\n").lower())
