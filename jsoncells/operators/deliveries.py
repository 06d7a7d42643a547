"""Audits and quality reports on feed deliveries before they are imported.

A delivery is one line of one file: ``file_name, byte_offset, line, source, fetched_at``. A resent
file produces exact duplicate rows, which are counted once unless stated otherwise. Wherever possible
a line is replaced by its 16-byte content key before the first shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.operators import records
from jsoncells.operators.joins import salted_join
from jsoncells.operators.keys import LINE_KEY_EXPR, dedup_by_content
from jsoncells.workspace import checkpoint


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_path, line_no, line, error`` for each invalid line from ``read_lines_with_positions``.

    The files are read once. Only the invalid lines and one summary row per split are shuffled. Line
    numbers are derived from the line counts of earlier splits, so no task processes a huge file whole.
    """
    split_keys = ["file_path", "split_start"]
    validated = records.parse_fields(lines, {}, "line").withColumn(
        "error", F.expr("if(well_encoded, error, 'bad_encoding')")
    )
    error_details = F.expr(
        "CASE WHEN error IS NOT NULL THEN struct(ordinal, line, error) END AS fault"
    )
    split_summary = checkpoint(
        validated.groupBy(*split_keys, error_details).agg(
            F.expr("min(ordinal) AS first"), F.expr("count(*) AS n")
        )
    )
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        split_summary.groupBy(*split_keys)
        .agg(F.expr("min(first) AS first"), F.expr("sum(n) AS n"))
        .withColumn("through", cumulative_lines)
        .selectExpr(*split_keys, "through - n - first + 1 AS shift")
    )
    errors = split_summary.where("fault IS NOT NULL").selectExpr(*split_keys, "fault.*")
    return salted_join(errors, offsets, split_keys).selectExpr(
        "file_path", "ordinal + shift AS line_no", "line", "error"
    )


def file_import_audit(deliveries: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Count the lines in each file that are already stored, new, or duplicates of an earlier delivery."""
    file_key_counts = checkpoint(
        deliveries.selectExpr(LINE_KEY_EXPR, "file_name", "byte_offset", "fetched_at")
        .groupBy("row_key", "file_name")
        .agg(
            F.expr("count(DISTINCT byte_offset) AS n"),
            F.expr("min(fetched_at) AS fetched_at"),
        )
    )
    new_keys = (
        file_key_counts.groupBy("row_key")
        .agg(F.expr("min(struct(fetched_at, file_name)).file_name AS first_file"))
        .join(stored_keys.selectExpr("row_key").distinct(), "row_key", "left_anti")
    )
    return (
        salted_join(file_key_counts, new_keys, ["row_key"], "left")
        .groupBy("file_name")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(if(first_file IS NULL, n, 0)) AS n_stored"),
            F.expr("count_if(first_file = file_name) AS n_new"),
        )
        .selectExpr("*", "n_lines - n_stored - n_new AS n_repeated")
    )


def repeated_lines(deliveries: DataFrame) -> DataFrame:
    """Return lines delivered more than once, with delivery, file and source counts and first and last fetch times."""
    occurrences = deliveries.selectExpr(
        LINE_KEY_EXPR, "file_name", "byte_offset", "source", "fetched_at"
    ).distinct()
    duplicate_stats = (
        occurrences.groupBy("row_key")
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr("count(DISTINCT file_name) AS n_files"),
            F.expr("count(DISTINCT source) AS n_sources"),
            F.expr("min(fetched_at) AS first_at"),
            F.expr("max(fetched_at) AS last_at"),
        )
        .where("n_deliveries > 1")
    )
    lines = dedup_by_content(deliveries, partition_by_key=True).selectExpr(
        "row_key", "value AS line"
    )
    return lines.join(duplicate_stats, "row_key")


def compute_source_overlap(deliveries: DataFrame) -> DataFrame:
    """Return distinct and shared line counts for each pair of sources with lines in common.

    Lines are first counted per set of sources, and pairs are generated from the distinct sets only.
    A set is never larger than the pairs that it contributes to the result.
    """
    source_sets = checkpoint(
        deliveries.where("source IS NOT NULL")
        .groupBy(F.expr(LINE_KEY_EXPR))
        .agg(F.expr("sort_array(collect_set(source)) AS sources"))
        .groupBy("sources")
        .agg(F.expr("count(*) AS n"))
    )
    exploded = source_sets.selectExpr(
        "sources", "n", "posexplode(sources) AS (place, source_a)"
    )
    source_counts = exploded.groupBy("source_a").agg(F.expr("sum(n) AS n_a"))
    pair_counts = (
        exploded.selectExpr(
            "source_a",
            "explode(slice(sources, place + 2, size(sources))) AS source_b",
            "n",
        )
        .groupBy("source_a", "source_b")
        .agg(F.expr("sum(n) AS n_common"))
    )
    return (
        pair_counts.join(source_counts, "source_a")
        .join(source_counts.toDF("source_b", "n_b"), "source_b")
        .selectExpr(
            "source_a",
            "source_b",
            "n_a",
            "n_b",
            "n_common",
            "n_common / least(n_a, n_b) AS overlap",
        )
    )


def compute_quality_rollup(deliveries: DataFrame, field: str = "author") -> DataFrame:
    """Count total, distinct, invalid, countable and flattenable lines by source and day, with all subtotals."""
    parsed = records.parse_records(deliveries, "line").selectExpr(
        "*", "error IS NOT NULL AS broken"
    )
    validated = records.mark_unflattenable(parsed).selectExpr(
        "*", "error IS NULL AS flattenable"
    )
    quality_flags = records.mark_uncountable(validated, field).selectExpr(
        "file_name",
        "byte_offset",
        "source",
        "date(fetched_at) AS day",
        LINE_KEY_EXPR,
        "broken",
        "key IS NOT NULL AS countable",
        "flattenable",
    )
    totals = (
        quality_flags.distinct()
        .cube("source", "day")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'source_day', 'source', 'day', 'total') AS level"
            ),
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT row_key) AS n_distinct"),
            F.expr("count_if(broken) AS n_broken"),
            F.expr("count_if(countable) AS n_countable"),
            F.expr("count_if(flattenable) AS n_flattenable"),
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def count_lines_by_author(lines: DataFrame) -> DataFrame:
    """Count each author's distinct lines (``n``) and total lines including duplicate rows (``n_lines``)."""
    with_author = records.extract_string_fields(
        lines.selectExpr("line"), ["author"], "line"
    )
    return (
        with_author.selectExpr("author", LINE_KEY_EXPR)
        .groupBy("author")
        .agg(F.expr("count(DISTINCT row_key) AS n"), F.expr("count(*) AS n_lines"))
    )
