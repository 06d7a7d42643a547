"""Approximate queries for cases where an exact result is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import authors, sketches
from jsoncells.plans import summaries
from jsoncells.queries.common import (
    RECORD_COLUMN,
    read_flat_fields,
    read_lines_for_parsing,
    hex_encode_keys,
    read_records_for_parsing,
)
from jsoncells.sources.datasets import read_table, table_path
from jsoncells.workspace import Workspace


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to distinguish identifiers from categorical fields."""
    return sketches.estimate_field_cardinality(read_flat_fields(spark, data_dir))


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter authors (at least 0.5% of incoming lines) without counting every author."""
    return sketches.find_heavy_hitter_authors(read_lines_for_parsing(spark, data_dir))


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line size percentiles per feed, for sizing cells and files before an import."""
    return sketches.compute_line_size_percentiles(
        read_table(spark, data_dir, "feed_lines")
    )


def approx_balanced_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine split keys that evenly partition a table keyed by author."""
    return authors.compute_balanced_splits(
        authors.count_by_author(read_records_for_parsing(spark, data_dir))
    )


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily author sketches and estimate daily, weekly and cumulative distinct author counts."""
    sketches_df = summaries.add_daily_authors(
        read_lines_for_parsing(spark, data_dir), Workspace(spark).path("days")
    )
    return sketches.estimate_rolling_authors(sketches_df)


def approx_stored_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of existing keys and flag the incoming lines that still need a lookup."""
    filter_path = Workspace(spark).path("filter")
    summaries.store_bloom_filter(
        spark, table_path(data_dir, "json_cells"), *RECORD_COLUMN, filter_path
    )
    return hex_encode_keys(
        summaries.probe_stored_bloom_filter(
            read_table(spark, data_dir, "feed_lines"), filter_path
        )
    )
