"""Data profiling queries for record fields, authors, links and tags."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import authors, links, nested, schemas
from jsoncells.operators.versions import scan_column
from jsoncells.queries.common import (
    FAMILY,
    read_current_records,
    read_flat_fields,
    hex_encode_keys,
    read_records_for_parsing,
)
from jsoncells.sources.datasets import read_table


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and types of each top-level field in the stored records."""
    return schemas.profile_fields(read_current_records(spark, data_dir))


def record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by key set to show which schemas the column contains."""
    return hex_encode_keys(
        schemas.count_key_sets(read_records_for_parsing(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each feed added a field, dropped it or changed its type."""
    return schemas.schema_drift(read_table(spark, data_dir, "feed_lines"))


def top_values_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each flattened field as a preview of its contents."""
    return schemas.top_values_per_field(read_flat_fields(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors by stored record count, with their share of the table."""
    return authors.top_authors(
        authors.count_by_author(read_records_for_parsing(spark, data_dir))
    )


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate author names that exact matching counts separately."""
    return authors.find_name_variants(
        authors.count_by_author(read_records_for_parsing(spark, data_dir))
    )


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's record count, distinct link count and top link from the routed tables."""
    return authors.build_author_profiles(
        scan_column(read_table(spark, data_dir, "info_cells"), FAMILY, "author"),
        scan_column(read_table(spark, data_dir, "link_cells"), FAMILY, "link"),
    )


def count_by_link_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct links per host to show which sites the feeds link to."""
    return links.count_by_host(
        scan_column(read_table(spark, data_dir, "link_cells"), FAMILY, "link")
    )


def count_by_array_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and authors per tag. Tags are an array field, which the standard count does not support."""
    return nested.count_by_array_field(
        read_records_for_parsing(spark, data_dir), "tags"
    )


def top_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten links per day by distinct author count."""
    return links.top_links_per_day(read_records_for_parsing(spark, data_dir))
