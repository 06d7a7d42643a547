"""Data quality checks for stored tables and incoming feeds."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import audits, deliveries, nested
from jsoncells.operators.versions import filter_by_family
from jsoncells.queries.common import (
    FAMILY,
    read_current_records,
    read_flat_fields,
    read_lines_for_parsing,
    hex_encode_keys,
    read_record_writes,
    read_records_for_parsing,
)
from jsoncells.sources.datasets import read_table


def column_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and stale storage per column to identify compaction candidates."""
    table_names = ("json_cells", "flat_cells", "info_cells", "link_cells")
    return audits.compute_column_storage_stats(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def audit_content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that a new import would duplicate or overwrite because key and content no longer match."""
    return hex_encode_keys(
        audits.audit_content_keys(read_record_writes(spark, data_dir))
    )


def reconcile_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flattened table against the stored records, row by row."""
    return hex_encode_keys(
        audits.reconcile_flat_table(
            read_current_records(spark, data_dir), read_flat_fields(spark, data_dir)
        )
    )


def audit_routed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misrouted cells, and rows that an interrupted routing job wrote to only one table."""
    tables = (
        filter_by_family(read_table(spark, data_dir, name), FAMILY)
        for name in ("info_cells", "link_cells")
    )
    return hex_encode_keys(audits.audit_routed_tables(*tables))


def diff_cell_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that differ between the flattened table and the routed tables, which should match."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("flat_cells", "info_cells", "link_cells")
    )
    return hex_encode_keys(audits.diff_flat_and_routed(*tables))


def equivalent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that are different serializations of the same record, and identify which to keep."""
    return hex_encode_keys(
        nested.equivalent_records(read_records_for_parsing(spark, data_dir))
    )


def file_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and already stored lines per incoming file to preview an import."""
    return deliveries.file_import_audit(
        read_table(spark, data_dir, "feed_lines"), read_record_writes(spark, data_dir)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines that an import silently deduplicates."""
    return hex_encode_keys(
        deliveries.repeated_lines(read_table(spark, data_dir, "feed_lines"))
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines shared by each pair of feeds to detect mirrored feeds."""
    return deliveries.compute_source_overlap(read_table(spark, data_dir, "feed_lines"))


def import_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid records by feed and day, with subtotals, to trace their source."""
    return deliveries.compute_quality_rollup(read_lines_for_parsing(spark, data_dir))
