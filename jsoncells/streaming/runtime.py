"""Shared helpers for streaming jobs: sources, query startup and deduplication.

No job uses a watermark, because late rows must never be dropped. State therefore grows with the
data. It is stored off-heap in RocksDB, and a micro-batch loads only the keys, or shards of keys,
that it contains. A job's checkpoint location and output tables are coupled: reset both or neither.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jsoncells.functions.batched import pickle_module_by_value
from jsoncells.sources.text_files import DECODED_LINE_EXPR, TEXT_OPTIONS
from jsoncells.workspace import session_defaults

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, a file source skips files modified more than a week before the newest file.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from the text files in a directory, using the same decoding as ``read_lines``."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, **_NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.text(input_dir).selectExpr(DECODED_LINE_EXPR)


def stream_rows(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream rows from the Parquet files in a directory and its subdirectories."""
    reader = spark.readStream.options(
        **_NO_FILE_AGE_LIMIT_OPTIONS,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.schema(schema).parquet(input_dir)


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch of ``df`` to ``write_batch``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes
    the available data and terminates. Interrupted batches are replayed, so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, and its number of state partitions can never change.
    partition_conf = {
        "spark.sql.shuffle.partitions": str(
            df.sparkSession.sparkContext.defaultParallelism
        )
    }
    with session_defaults(df.sparkSession, _ROCKSDB_STATE_CONF | partition_conf):
        return writer.option("checkpointLocation", checkpoint_location).start()


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, no matter how late a duplicate arrives.

    Spark shuffles every duplicate to the task that holds the key's state, so identical rows are first
    dropped map-side within each Arrow batch.
    """
    return df.mapInArrow(
        pickle_module_by_value(_deduplicate_per_batch), df.schema
    ).dropDuplicates(list(key_cols))


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()
