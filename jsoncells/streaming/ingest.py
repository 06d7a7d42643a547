"""Streaming import, routing and upserts.

These jobs are stateless and by default read no stored rows: every micro-batch is an upsert, and the
tables resolve duplicates and replays on read. The cost of a batch does not grow with table size.
"""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jsoncells.operators import flatten
from jsoncells.operators.keys import dedup_by_content
from jsoncells.operators.puts import PUT_ORDER, get_invalid_puts, get_latest_puts
from jsoncells.operators.records import get_rejected_rows, filter_valid_rows
from jsoncells.operators.versions import CELL_KEY, validate_column
from jsoncells.plans.flattening import validate_for_flattening
from jsoncells.plans.importing import import_lines
from jsoncells.sources.datasets import SCHEMAS
from jsoncells.sources.tables import (
    CellTable,
    KeyedTable,
    open_cell_table,
    next_version,
)
from jsoncells.streaming.runtime import start
from jsoncells.workspace import cached


def stream_import(
    lines: DataFrame,
    table: str,
    family: str,
    qualifier: str,
    progress: str,
    interval: str | None = None,
    only_new: bool = False,
) -> StreamingQuery:
    """Import incoming lines keyed by content hash, one cell per distinct line.

    A duplicate line in a later batch adds another version of its cell until the table is compacted.
    With ``only_new`` it is skipped, at the cost of reading the stored keys in every batch.
    """
    validate_column(family, qualifier)
    line_counts = _line_count_table(lines.sparkSession, progress)
    versions = _generate_increasing_versions(open_cell_table(lines.sparkSession, table))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        import_stats = import_lines(
            batch_df, table, family, qualifier, only_new, next(versions)
        )
        line_counts.upsert(
            batch_df.sparkSession.sql(
                f"SELECT {batch_id}L AS batch_id, {import_stats.n_lines}L AS n_lines"
            ),
            batch_id,
        )

    return start(lines.selectExpr("line"), write_batch, progress, interval)


def lines_read(spark: SparkSession, progress: str) -> int:
    """Return the number of lines ``stream_import`` has read across all runs, including duplicates."""
    return (
        _line_count_table(spark, progress)
        .current()
        .selectExpr("coalesce(sum(n_lines), 0)")
        .first()[0]
    )


def stream_flatten_and_route(
    lines: DataFrame,
    family: str,
    info_location: str,
    link_location: str,
    rejects_path: str,
    progress: str,
    interval: str | None = None,
    link_field: str = flatten.LINK,
) -> StreamingQuery:
    """Key and flatten incoming lines into the info and link tables; write rejects to ``rejected_lines_table``."""
    validate_column(family, link_field)
    spark = lines.sparkSession
    info_table = open_cell_table(spark, info_location)
    link_table = open_cell_table(spark, link_location)
    versions = _generate_increasing_versions(info_table, link_table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_for_flattening(dedup_by_content(batch_df))
        ) as validated_df:
            rejected_lines_table(spark, rejects_path).upsert(
                get_rejected_rows(validated_df), batch_id
            )
            version = next(versions)
            info_table.upsert(
                flatten.flatten_fields(
                    filter_valid_rows(validated_df), family, without=link_field
                ),
                version,
            )
            link_table.upsert(
                flatten.flatten_field(
                    filter_valid_rows(validated_df), family, link_field
                ),
                version,
            )

    return start(lines.selectExpr("line"), write_batch, progress, interval)


def rejected_lines_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of lines rejected by ``stream_flatten_and_route``, deduplicated by row key."""
    return KeyedTable(
        spark,
        path,
        "row_key binary, value string, error string, version bigint",
        ["row_key"],
    )


def stream_upsert(
    puts: DataFrame,
    table: str,
    quarantine_path: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming cell writes into ``put_table`` and quarantine the invalid ones."""
    spark = puts.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantined_puts_table(spark, quarantine_path).upsert(
            get_invalid_puts(batch_df), batch_id
        )
        put_table(spark, table).append(get_latest_puts(batch_df))

    return start(puts, write_batch, progress, interval)


def put_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the cell table ordered by the sender's timestamp, so that a late put cannot overwrite a newer one."""
    schema = "row_key binary, family string, qualifier string, value string, put_at timestamp_ntz, put_id bigint"
    return KeyedTable(spark, path, schema, CELL_KEY, order=PUT_ORDER)


def quarantined_puts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of puts quarantined by ``stream_upsert``, with their errors, deduplicated by ``put_id``."""
    return KeyedTable(
        spark, path, f"{SCHEMAS['cell_puts']}, error string, version bigint", ["put_id"]
    )


def _line_count_table(spark: SparkSession, progress: str) -> KeyedTable:
    schema = "batch_id bigint, n_lines bigint, version bigint"
    return KeyedTable(spark, f"{progress}/lines_read", schema, ["batch_id"])


def _generate_increasing_versions(*tables: CellTable) -> Iterator[int]:
    version = next_version(*tables)
    while True:
        yield version
        version = max(version + 1, time.time_ns() // 1000)
