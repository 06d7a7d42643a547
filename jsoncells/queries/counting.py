"""Queries that count records by author or link, as individual steps and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import authors, counts, deliveries, records
from jsoncells.operators.ranking import with_position
from jsoncells.plans import counting, incremental
from jsoncells.queries.common import (
    RECORD_COLUMN,
    START_OF_FEBRUARY,
    read_current_records,
    read_lines_for_parsing,
    hex_encode_keys,
    read_records_for_parsing,
)
from jsoncells.sources import text_files
from jsoncells.sources.datasets import table_path
from jsoncells.workspace import Workspace


def extract_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's author as ``key``, or an ``error`` if it cannot be extracted."""
    extracted_df = records.extract_field(
        read_current_records(spark, data_dir), "author"
    )
    return hex_encode_keys(extracted_df.selectExpr("row_key", "key", "error"))


def job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters for a count by author: rows and cells read, and valid and rejected rows."""
    return counts.compute_job_counters(
        records.extract_field(read_current_records(spark, data_dir), "author")
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records per author. The result is unordered."""
    return authors.count_by_author(read_records_for_parsing(spark, data_dir)).toDF(
        "key", "n"
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the author counts by key in ascending UTF-8 byte order."""
    return counts.sort_by_key(count_by_key(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the author counts as a text report and read its lines back."""
    report_path = Workspace(spark).path("report")
    text_files.write_report(
        count_by_key(spark, data_dir), report_path, single_file=False
    )
    return spark.read.text(report_path, lineSep="\n").toDF("line")


def count_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by author, write a single sorted report file, and return the counts."""
    return _count_by_field(spark, data_dir, "author", single_file=True)


def sharded_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts by link, sharded into sorted files as there are too many for one file."""
    return with_position(
        _count_by_field(spark, data_dir, "link", single_file=False), ["link"]
    )


def count_lines_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines per author, both with and without duplicates."""
    return deliveries.count_lines_by_author(read_lines_for_parsing(spark, data_dir))


def refresh_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store January's author counts, refresh them incrementally, and return the deltas."""
    job_args = (
        spark,
        table_path(data_dir, "json_cells"),
        *RECORD_COLUMN,
        Workspace(spark).path("counts"),
    )
    incremental.refresh_counts(*job_args, up_to=START_OF_FEBRUARY)
    return incremental.refresh_counts(*job_args).withColumnRenamed("key", "author")


def _count_by_field(
    spark: SparkSession, data_dir: str, field: str, single_file: bool
) -> DataFrame:
    workspace = Workspace(spark)
    result = counting.count_by_field(
        spark,
        table_path(data_dir, "json_cells"),
        *RECORD_COLUMN,
        workspace.path("report"),
        field,
        workspace.path("rejects"),
        single_file,
    )
    return result.counts.toDF(field, "n")
