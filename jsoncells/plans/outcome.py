"""Job counters and publishing of rejected rows."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from jsoncells.operators.counts import counter_columns
from jsoncells.operators.records import get_rejected_rows
from jsoncells.plans.sharing import SharedRecords
from jsoncells.sources.snapshots import Snapshots
from jsoncells.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportCounters:
    """Counts of lines read (including duplicates) and cells written."""

    n_lines: int
    n_written: int


@dataclass(frozen=True)
class RecordCounters:
    """Counts of rows and cells read, valid and rejected rows, and cells or rows written."""

    n_rows: int
    n_cols: int
    n_valid: int
    n_error: int
    n_written: int


def count_and_publish_rejects(
    job_name: str,
    validated_df: DataFrame,
    rejects_path: str | None,
    written_count: Column | int,
) -> RecordCounters:
    """Compute job counters and, if ``rejects_path`` is set, publish the rejected rows as a snapshot.

    ``written_count`` is the output count, or an aggregate over ``validated_df`` that computes it.
    Counters use aggregates rather than accumulators, so task retries cannot inflate them.
    """
    *input_counts, n_written = validated_df.agg(
        *counter_columns(), F.lit(written_count)
    ).first()
    counters = RecordCounters(*input_counts, n_written or 0)
    if rejects_path:
        Snapshots(validated_df.sparkSession, rejects_path).publish(
            get_rejected_rows(validated_df)
        )
    log.info("%s: %s", job_name, counters)
    return counters


def write_with_counters(
    job_name: str,
    validated_df: DataFrame,
    rejects_path: str | None,
    written_count: Column,
    writers: Sequence[Callable[[DataFrame], None]],
    shared_records: SharedRecords | None = None,
) -> RecordCounters:
    """Like ``count_and_publish_rejects``, but also pass ``validated_df`` to each writer in order.

    Counters are observed during the first write to avoid a separate counting pass. Rows are cached
    only if there are multiple writes or ``shared_records`` is given. Writers should not shuffle
    ``validated_df``: Spark counts a retried task exactly once only in the result stage.
    """
    if shared_records:
        shared_records.keep(validated_df)
    if rejects_path:
        writers = [
            lambda df: Snapshots(validated_df.sparkSession, rejects_path).publish(
                get_rejected_rows(df)
            ),
            *writers,
        ]
    elif len(writers) > 1 and not shared_records:
        # Materialize the cache first so Spark can tell that its partitioning matches a bucketed table.
        writers = [lambda df: df.write.format("noop").mode("append").save(), *writers]
    observation = Observation()
    with (
        cached(validated_df)
        if len(writers) > 1 and not shared_records
        else nullcontext()
    ):
        writers[0](
            validated_df.observe(
                observation,
                *counter_columns(),
                F.coalesce(written_count, F.lit(0)).alias("n_written")
            )
        )
        for write in writers[1:]:
            write(validated_df)
    counters = RecordCounters(**observation.get)
    log.info("%s: %s", job_name, counters)
    return counters
