"""Approximate aggregations using compact sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.operators import joins
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.records import extract_string_fields

# 2**14 registers take at most 16 KB and give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Three keys per 64-bit word, at six bits each, give a Bloom filter false positive rate of about 0.15 percent.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6
# Number of per-task sketches merged in each intermediate group.
MERGE_FAN_IN = 1000

# Size in bytes of one Bloom filter word when broadcast.
_WORD_BYTES = 48


def estimate_field_cardinality(cells: DataFrame) -> DataFrame:
    """Return each qualifier's exact cell count (``n_cells``) and approximate cardinality (``distinct_estimate``)."""
    estimate_expr = f"greatest(1, least(count(*), hll_sketch_estimate({_hll_sketch_expr('value')})))"
    return cells.groupBy("qualifier").agg(
        F.expr("count(*) AS n_cells"), F.expr(f"{estimate_expr} AS distinct_estimate")
    )


def find_heavy_hitter_authors(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find authors with at least ``min_share`` of all lines, using one fixed-size sketch per task.

    The estimation error is less than ``tolerance`` times the total. Authors whose share is more than
    ``tolerance`` below the threshold are never reported.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be positive and below the share")
    # The error of the frequent-items sketch is at most 3.5 / max_tracked of the total.
    max_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    # Merge in two stages so that a scan with many partitions does not send every sketch to one task.
    partial_sketches = (
        extract_string_fields(lines.selectExpr("line"), ["author"], "line")
        .selectExpr(
            "author", f"spark_partition_id() div {MERGE_FAN_IN} AS neighbourhood"
        )
        .groupBy("neighbourhood")
        .agg(
            F.expr(f"approx_top_k_accumulate(author, {max_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # The grouping key is always true. A global aggregate would fail on empty input, with no sketches to combine.
    summary = partial_sketches.groupBy(F.expr("n > 0")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
        ),
        F.expr("sum(n) AS n_total"),
    )
    return summary.selectExpr("inline(top) AS (author, n_estimate)", "n_total").where(
        f"n_estimate >= n_total * {min_share - tolerance / 2!r}D"
    )


def compute_line_size_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the given percentiles and the maximum of the line size in bytes, per source.

    The results are exact because they come from a histogram. The histogram stays small: ``n`` distinct
    line sizes require at least ``n * n / 2`` bytes of input.
    """
    sizes = deliveries.selectExpr("source", "bigint(octet_length(line)) AS size")
    window = Window.partitionBy("source")
    histogram = count_by_key(sizes, "source", "size").withColumns(
        {
            "through": F.sum("n").over(window.orderBy("size")),
            "total": F.sum("n").over(window),
        }
    )
    percentile_cols = (
        F.expr(f"min(if(100 * through >= {p:d} * total, size, NULL)) AS p{p:d}_bytes")
        for p in percentiles
    )
    return histogram.groupBy("source").agg(
        F.expr("sum(n) AS n_lines"), *percentile_cols, F.expr("max(size) AS max_bytes")
    )


def build_daily_author_sketches(deliveries: DataFrame) -> DataFrame:
    """Return ``day, sketch``, with a mergeable HyperLogLog sketch of the authors fetched on each day."""
    daily_authors = extract_string_fields(
        deliveries.selectExpr("date(fetched_at) AS day", "line"), ["author"], "line"
    )
    return daily_authors.groupBy("day").agg(
        F.expr(f"{_hll_sketch_expr('author')} AS sketch")
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each day. An author present in several sketches is counted once."""
    return sketches.groupBy("day").agg(F.expr("hll_union_agg(sketch) AS sketch"))


def estimate_rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct authors. The windows run over one row per day."""
    window = Window.orderBy(F.unix_date("day"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "day",
        F.hll_sketch_estimate("sketch").alias("authors_day"),
        F.hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "authors_week"
        ),
        F.hll_sketch_estimate(merged_sketch.over(window)).alias("authors_to_date"),
    )


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the row keys, as a table of ``word, bits, n_words``.

    All bits for a key are in one word, so the filter can be built with an aggregation and probed with
    a join, and no single node has to hold all of it.
    """
    n_words = (
        df.selectExpr("approx_count_distinct(row_key)").first()[0] // KEYS_PER_WORD + 1
    )
    return (
        df.groupBy(F.expr(_word_index_expr(n_words)))
        .agg(F.expr(f"bit_or({_key_bitmask_expr()}) AS bits"))
        .selectExpr("word", "bits", f"{n_words}L AS n_words")
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``row_key, maybe_stored`` per distinct key, shuffling keys once. False means the key is definitely new."""
    first_row = bloom_filter.selectExpr("n_words").first()
    n_words = first_row.n_words if first_row else 1
    indexed_keys = df.selectExpr("row_key", _word_index_expr(n_words))
    if n_words * _WORD_BYTES <= joins.BROADCAST_BYTES:
        joined = indexed_keys.distinct().join(F.broadcast(bloom_filter), "word", "left")
    else:
        keys_by_word = indexed_keys.groupBy("word").agg(
            F.expr("collect_set(row_key) AS row_keys")
        )
        joined = keys_by_word.join(bloom_filter, "word", "left").selectExpr(
            "explode(row_keys) AS row_key", "bits"
        )
    return joined.selectExpr(
        "row_key", f"({_key_bitmask_expr()} & ~coalesce(bits, 0)) = 0 AS maybe_stored"
    )


def _hll_sketch_expr(text_col: str) -> str:
    # Hash the value first because the sketch ignores empty strings.
    return f"hll_sketch_agg(xxhash64({text_col}), {HLL_PRECISION})"


def _word_index_expr(n_words: int) -> str:
    return f"pmod(xxhash64(row_key), {n_words}) AS word"


def _key_bitmask_expr() -> str:
    bit_positions = (
        f"int(shiftright(xxhash64(1, row_key), {6 * i}) & 63)"
        for i in range(BITS_PER_KEY)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )
