"""Queries that backfill the streaming jobs from the dataset in several batches, restarting between batches."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators.joins import find_skewed_keys
from jsoncells.operators.versions import get_column_writes
from jsoncells.queries.common import (
    FAMILY,
    RECORD_COLUMN,
    read_current_cells,
    read_routed_cells,
    hex_encode_keys,
)
from jsoncells.sources.datasets import read_table
from jsoncells.streaming import counters, ingest, pairing, sessions
from jsoncells.streaming.backfill import backfill
from jsoncells.workspace import Workspace

log = logging.getLogger(__name__)


def stream_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feed lines as a stream and return the table's current cells."""
    table_path, progress_dir = _make_workspace_paths(spark, "table", "progress")
    backfill(
        lambda lines: ingest.stream_import(
            lines, table_path, *RECORD_COLUMN, progress_dir
        ),
        read_table(spark, data_dir, "feed_lines"),
    )
    log.info("streaming import: %d lines read", ingest.lines_read(spark, progress_dir))
    return read_current_cells(spark, table_path)


def stream_flatten_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and route the feed lines as a stream and return the cells of both routed tables."""
    info_path, link_path, rejects_path, progress_dir = _make_workspace_paths(
        spark, "info", "link", "rejects", "progress"
    )
    backfill(
        lambda lines: ingest.stream_flatten_and_route(
            lines, FAMILY, info_path, link_path, rejects_path, progress_dir
        ),
        read_table(spark, data_dir, "feed_lines"),
    )
    return read_routed_cells(spark, info_path, link_path)


def stream_upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of possibly duplicate or out-of-order writes and return the latest write per cell."""
    table_path, quarantine_path, progress_dir = _make_workspace_paths(
        spark, "table", "quarantine", "progress"
    )
    backfill(
        lambda puts: ingest.stream_upsert(
            puts, table_path, quarantine_path, progress_dir
        ),
        read_table(spark, data_dir, "cell_puts"),
    )
    return hex_encode_keys(ingest.put_table(spark, table_path).current())


def stream_count_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts per author from writes to the import table, including updates."""
    table_path, progress_dir = _make_workspace_paths(spark, "counts", "progress")
    backfill(
        lambda writes: counters.stream_count_by_field(
            writes, *RECORD_COLUMN, table_path, progress_dir
        ),
        read_table(spark, data_dir, "json_cells"),
    )
    return (
        counters.field_counts(spark, table_path)
        .current()
        .selectExpr("key AS author", "n")
    )


def stream_hourly_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of lines, valid records and errors per feed to monitor a running import."""
    table_path, progress_dir = _make_workspace_paths(spark, "counters", "progress")
    backfill(
        lambda lines: counters.stream_hourly_counters(lines, table_path, progress_dir),
        read_table(spark, data_dir, "feed_lines"),
    )
    return counters.hourly_counters(spark, table_path).current().drop("version")


def stream_author_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct record counts per author and day; late records update past days."""
    table_path, progress_dir = _make_workspace_paths(spark, "counts", "progress")
    backfill(
        lambda lines: counters.stream_daily_counts(lines, table_path, progress_dir),
        read_table(spark, data_dir, "feed_lines"),
    )
    return counters.daily_counts(spark, table_path).current().drop("version")


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts, merging two sessions when a late record closes the gap between them."""
    table_path, progress_dir = _make_workspace_paths(spark, "sessions", "progress")
    backfill(
        lambda lines: sessions.stream_sessions(lines, table_path, progress_dir),
        read_table(spark, data_dir, "feed_lines"),
    )
    return sessions.author_sessions(spark, table_path).current().drop("version")


def stream_rejoin_info_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each author write to the link writes that follow it within one minute."""
    table_path, progress_dir = _make_workspace_paths(spark, "pairs", "progress")
    tables = [
        read_table(spark, data_dir, name) for name in ("info_cells", "link_cells")
    ]
    join_inputs = get_column_writes(tables[0], FAMILY, "author").union(
        get_column_writes(tables[1], FAMILY, "link")
    )
    skewed_keys = find_skewed_keys(join_inputs, ["row_key"], pairwise=True)
    backfill(
        lambda info, link: pairing.stream_pairs(
            info, link, FAMILY, table_path, progress_dir, busy_rows=skewed_keys
        ),
        *tables
    )
    return hex_encode_keys(pairing.read_paired_writes(spark, table_path))


def _make_workspace_paths(spark: SparkSession, *names: str) -> list[str]:
    workspace = Workspace(spark)
    return [workspace.path(name) for name in names]
