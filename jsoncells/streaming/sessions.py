"""Incremental sessionization of posts by author.

Spark's built-in session windows would either drop late records or rewrite every session in every batch.
Instead, time is divided into periods, and one state entry holds the sessions for one shard of authors in
one period. A micro-batch loads only the entries that its records belong to, however late they are, and
writes only the sessions that changed. The rare session that spans periods is stored in parts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsoncells.functions.batched import pickle_module_by_value
from jsoncells.sources.tables import KeyedTable
from jsoncells.streaming.counters import extract_new_posts
from jsoncells.streaming.runtime import start
from jsoncells.streaming.shards import update_state, with_shard

# Period length in session gaps, which also bounds the number of sessions per author in a period.
GAPS_PER_PERIOD = 1024

_TIME_ORIGIN = "timestamp_ntz'0001-01-01'"
_INTERVAL_SCHEMA = "first long, last long, n long"


def stream_sessions(
    lines: DataFrame,
    table: str,
    progress: str,
    interval: str | None = None,
    gap_seconds: int = 1800,
    shards: int = 2048,
) -> StreamingQuery:
    """Upsert sessions into ``author_sessions``. Inactivity longer than ``gap_seconds`` ends a session.

    ``progress`` is the checkpoint location. Choose ``shards`` so that each shard holds a few thousand
    sessions per period.
    """
    intervals_df = (
        extract_new_posts(lines)
        .selectExpr(
            "author",
            f"bigint(posted - {_TIME_ORIGIN}) AS second",
            f"second div {gap_seconds:d} AS slot",
        )
        .mapInArrow(
            pickle_module_by_value(_preaggregate_posts),
            f"author string, slot long, {_INTERVAL_SCHEMA}",
        )
        .selectExpr(
            "author", "first", "last", "n", f"slot div {GAPS_PER_PERIOD} AS period"
        )
    )
    sharded_df = with_shard(intervals_df, "author", shards, progress)
    merge_fn = partial(pickle_module_by_value(_merge_sessions), gap_seconds=gap_seconds)
    changes_df = update_state(
        sharded_df, ["shard", "period"], merge_fn, f"author string, {_INTERVAL_SCHEMA}"
    ).selectExpr(
        "author",
        f"timestampadd(SECOND, first, {_TIME_ORIGIN}) AS started_at",
        f"timestampadd(SECOND, last, {_TIME_ORIGIN}) AS ended_at",
        "n",
        f"{gap_seconds:d} AS gap_seconds",
    )
    return start(
        changes_df,
        author_sessions(lines.sparkSession, table).upsert,
        progress,
        interval,
    )


def author_sessions(spark: SparkSession, path: str) -> KeyedTable:
    """Return the session table, keyed by author and start time.

    A count of zero is a tombstone for a session that was merged into another.
    """
    schema = "author string, started_at timestamp_ntz, ended_at timestamp_ntz, n long, gap_seconds int, version long"
    return _SessionTable(spark, path, schema, ["author", "started_at"], present="n > 0")


class _SessionTable(KeyedTable):
    def resolve(self, writes: DataFrame) -> DataFrame:
        """Return the stored sessions, merging the parts of those that span periods."""
        author_window = Window.partitionBy("author").orderBy("started_at")
        return (
            super()
            .resolve(writes)
            .withColumn(
                "pause",
                (F.col("started_at") - F.lag("ended_at").over(author_window)).cast(
                    "long"
                ),
            )
            .withColumn(
                "session", F.count_if(F.expr("pause > gap_seconds")).over(author_window)
            )
            .groupBy("author", "session")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(n) AS n"),
                F.expr("max(version) AS version"),
            )
            .drop("session")
        )


def _preaggregate_posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate posts by author and time bucket before the shuffle.

    A bucket is one session gap wide, so an author's posts within it always share a session.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(["author", "slot"], use_threads=False)
        intervals = groups.aggregate(
            [("second", "min"), ("second", "max"), ("second", "count")]
        )
        column_mapping = {
            "second_min": "first",
            "second_max": "last",
            "second_count": "n",
        }
        yield from intervals.rename_columns(column_mapping).to_batches()


def _merge_sessions(
    known: pa.Table, bursts: pa.Table, gap_seconds: int
) -> tuple[pa.Table, pa.Table]:
    """Merge each author's existing sessions (``known``) and new intervals (``bursts``) within the session gap.

    Returns all sessions and the changes: new or updated sessions, plus tombstones (a count of zero)
    for sessions that were merged into one with an earlier start.
    """
    intervals = pa.concat_tables([known, bursts])
    starts, ends, counts = (
        intervals[name].to_numpy() for name in ("first", "last", "n")
    )
    author_codes = (
        intervals["author"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    # Offset each author's times into a separate range, more than a gap apart, to process all authors in one pass.
    offsets = author_codes.astype(np.int64) * (
        ends.max() - starts.min() + gap_seconds + 1
    )
    # A stable sort keeps an existing session ahead of a new interval with the same start, so it is not tombstoned.
    order = np.argsort(starts + offsets, kind="stable")
    cutoffs = np.maximum.accumulate((ends + offsets)[order]) + gap_seconds
    boundaries = np.flatnonzero(
        np.append(True, (starts + offsets)[order][1:] > cutoffs[:-1])
    )
    start_indices = order[boundaries]
    session_ends = np.maximum.reduceat(ends[order], boundaries)
    session_counts = np.add.reduceat(counts[order], boundaries)
    sessions = pa.table(
        [
            intervals["author"].take(start_indices),
            starts[start_indices],
            session_ends,
            session_counts,
        ],
        schema=known.schema,
    )

    upserts = sessions.filter(
        (start_indices >= len(known)) | (session_counts > counts[start_indices])
    )
    superseded = known.filter(
        ~np.isin(np.arange(len(known)), start_indices)
    ).drop_columns("n")
    tombstones = superseded.append_column(
        "n", pa.array(np.zeros(len(superseded), np.int64))
    )
    return sessions, pa.concat_tables([upserts, tombstones])
