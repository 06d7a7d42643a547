"""Schemas and readers for a feed dataset: a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.sources.tables import CELL_SCHEMA

SCHEMAS = {
    "feed_lines": (
        "file_name string, byte_offset bigint, line string, source string, fetched_at timestamp_ntz"
    ),
    "feed_files": "file_name string, fetched_at timestamp_ntz, body binary",
    "json_cells": CELL_SCHEMA,
    "flat_cells": CELL_SCHEMA,
    "info_cells": CELL_SCHEMA,
    "link_cells": CELL_SCHEMA,
    "cell_puts": (
        "put_id bigint, row_key binary, family string, qualifier string, value string, put_at timestamp_ntz"
    ),
    "field_routes": "qualifier string, route string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
