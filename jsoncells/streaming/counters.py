"""Streaming counts that are updated after every micro-batch. Only changed counts are written."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsoncells.functions import json_text
from jsoncells.functions.batched import pickle_module_by_value
from jsoncells.functions.text import hour_start, parse_utc_timestamp
from jsoncells.operators import records
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.keys import LINE_KEY_EXPR
from jsoncells.operators.versions import get_column_writes
from jsoncells.sources.tables import KeyedTable
from jsoncells.streaming.runtime import deduplicate_stream, start
from jsoncells.streaming.shards import update_state, with_shard

_ERROR_CAUSES = ("malformed", "not_object", "empty_object", "null_value")
_MIN_VERSION = -(2**63)


def stream_hourly_counters(
    deliveries: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``hourly_counters`` table. The state holds one row per hour and source."""
    validated_df = records.mark_unflattenable(records.parse_records(deliveries, "line"))
    counters = validated_df.groupBy(
        F.expr(f"{hour_start('fetched_at')} AS hour_start"), "source"
    ).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(error IS NULL) AS n_valid"),
        *(
            F.expr(f"count_if(error = '{cause}') AS n_{cause}")
            for cause in _ERROR_CAUSES
        ),
    )
    return start(
        counters,
        hourly_counters(deliveries.sparkSession, table).upsert,
        progress,
        interval,
        "update",
    )


def hourly_counters(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that counts lines, valid records and errors by cause, per fetch hour and source."""
    count_columns = ", ".join(
        f"n_{name} bigint" for name in ("lines", "valid", *_ERROR_CAUSES)
    )
    schema = f"hour_start timestamp_ntz, source string, {count_columns}, version bigint"
    return KeyedTable(spark, path, schema, ["hour_start", "source"])


def extract_new_posts(lines: DataFrame) -> DataFrame:
    """Extract ``author, posted`` from incoming records that have both, deduplicating by line content."""
    posts = records.extract_string_fields(
        lines.selectExpr("line"), ["author", "posted"], "line"
    )
    timestamped_posts = posts.selectExpr(
        LINE_KEY_EXPR, "author", f"{parse_utc_timestamp('posted')} AS posted"
    ).where("posted IS NOT NULL")
    return deduplicate_stream(timestamped_posts, ["row_key"]).drop("row_key")


def stream_daily_counts(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_counts`` table. A late record updates the count for the day it was posted."""
    counts = count_by_key(
        extract_new_posts(lines).selectExpr("date(posted) AS day", "author"),
        "day",
        "author",
    )
    return start(
        counts,
        daily_counts(lines.sparkSession, table).upsert,
        progress,
        interval,
        "update",
    )


def daily_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct record counts per posting date and author."""
    return KeyedTable(
        spark,
        path,
        "day date, author string, n bigint, version bigint",
        ["day", "author"],
    )


def stream_count_by_field(
    writes: DataFrame,
    family: str,
    qualifier: str,
    table: str,
    progress: str,
    interval: str | None = None,
    field: str = "author",
    shards: int = 8192,
) -> StreamingQuery:
    """Maintain the ``field_counts`` table from cell writes that may arrive out of order.

    To retract counts, the job tracks each row's current field value in keyed state. When a newer write
    changes that value, it emits an increment and a decrement to a running sum. Size ``shards`` for
    a few thousand rows per shard.
    """
    parsed_df = records.parse_fields(
        get_column_writes(writes, family, qualifier), {"key": field}
    )
    # A single null would make pandas cast a whole shard's versions to float, losing precision.
    version_expr = f"coalesce(version, {_MIN_VERSION}L) AS version"
    keys = parsed_df.selectExpr(
        "row_key", f"{json_text.as_string('key')} AS key", version_expr
    )
    sharded_df = with_shard(
        keys.mapInArrow(pickle_module_by_value(_keep_latest_per_batch), keys.schema),
        "row_key",
        shards,
        progress,
    )
    counts = (
        update_state(
            sharded_df,
            ["shard"],
            pickle_module_by_value(_compute_count_deltas),
            "key string, change long",
        )
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr("sum(change) AS n"))
    )
    return start(
        counts,
        field_counts(writes.sparkSession, table).upsert,
        progress,
        interval,
        "update",
    )


def field_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current record counts per ``key``. Keys whose count drops to zero are treated as deleted."""
    return KeyedTable(
        spark, path, "key string, n bigint, version bigint", ["key"], present="n > 0"
    )


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest write per row key in each Arrow batch, so a hot key sends few writes to its stateful task."""
    for batch in batches:
        yield batch.take(_newest(batch))


def _newest(writes: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the index of the highest-version write per row key, taking the first on ties."""
    sorted_indices = pc.sort_indices(writes, [("version", "descending")])
    row_keys = writes["row_key"].take(sorted_indices)
    return (
        sorted_indices.take(pc.index_in(pc.unique(row_keys), row_keys))
        .to_numpy()
        .astype(np.int64)
    )


def _compute_count_deltas(
    known: pa.Table, arrived: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the latest write per row key and the nonzero count delta (``change``) per ``key``."""
    writes = pa.concat_tables([known, arrived])
    latest_indices = _newest(writes)
    keys = writes["key"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = keys.indices.to_numpy()
    n_keys = len(keys.dictionary)
    deltas = np.bincount(codes[latest_indices], minlength=n_keys) - np.bincount(
        codes[: len(known)], minlength=n_keys
    )
    return writes.take(latest_indices), pa.table(
        {"key": keys.dictionary, "change": deltas}
    ).filter(deltas != 0)
