"""Utilities for rebatching Arrow text data by size and splitting it with vectorized operations."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Bytes of text that a task processes at a time. Its working arrays are a small multiple of this size.
BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 256


def pickle_by_value(func: Callable) -> Callable:
    """Register this package for pickling by value, so ``func`` runs on executors that do not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return func


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block that ``iter_blocks`` yields for each partition."""
    return df.mapInArrow(
        pickle_by_value(lambda batches: map(func, iter_blocks(batches, block_bytes))),
        schema,
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into non-empty blocks with about ``block_bytes`` of ``text`` each. Rows are never split."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)
    # Python workers are reused across tasks and would otherwise retain memory that the JVM needs for other stages.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. ``offsets`` must span all the values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array with one element per segment of ``data``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_distinct_chunks(
    texts: pa.Array, mark_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded chunks, so that expensive work runs once per distinct chunk.

    A new chunk starts at each byte flagged by ``mark_boundaries``. Returns the distinct chunks,
    the dictionary index of every chunk, and each text's offset into those indices.
    """
    data, offsets = to_byte_buffer(texts)
    is_start = np.append(mark_boundaries(data), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    chunks = to_binary_array(data, starts).dictionary_encode()
    distinct_chunks = (
        chunks.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return distinct_chunks, chunks.indices.to_numpy(), np.searchsorted(starts, offsets)
