"""Hierarchical packing of documents into training sequences of several context sizes.

Each document is split into full windows of the longest size, and the remainder is assigned to the
shortest tier that fits it. Tiers are packed from longest to shortest using best-fit decreasing, with
gaps filled from the shorter tiers. Each tier's sequences are then grouped into steps of similar
attention cost (based on Yao et al., "Hierarchical Balance Packing", 2025).

Each task tokenizes and packs its own partition in blocks of a few thousand documents, so text is
tokenized once and never shuffled. ``with_steps`` balances pieces across the whole corpus using one
narrow row per sequence. ``pack_into_steps`` forms full steps within each block first and passes only
the remainder to ``with_steps``, so few token ids are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.batches import (
    iter_blocks,
    lengths_to_offsets,
    to_binary_array,
    pickle_by_value,
)
from jsoncells.llm.encoding import Encoder
from jsoncells.llm.expressions import sanitize_text
from jsoncells.operators.ranking import with_position
from jsoncells.workspace import stored

LENGTH_TIERS = (64, 256, 1024)
# Bytes of text packed per block.
BLOCK_BYTES = 8 * 2**20
# Copies of a document are assigned round-robin to lanes, which are packed separately so they share no sequence.
N_LANES = 4

_NUMERIC_COLUMNS = (
    "row_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
)
_PIECE_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, ids binary"
)
# Block-local steps reuse a sequence id as their step id. Cross-block step ids start here to avoid collisions.
_FIRST_SHARED_STEP = 2**62


class Piece(NamedTuple):
    """A contiguous span of one row's tokens. Pieces sort by length."""

    length: int
    row: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = LENGTH_TIERS,
    end_id: int = 0,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences, appending ``end_id`` to each text; return one row per piece.

    Output columns are ``doc_id``; ``row_id``, which distinguishes rows with null or duplicate ids; ``start, length``
    within the document's ``doc_tokens``; ``sequence_id, offset``; the sequence's ``tier``; and ``ids``
    as little-endian unsigned 32-bit integers. Every row is packed, and null text is treated as empty. Each
    sequence is exactly as long as its tier, except the last in each block and lane. The result is
    deterministic for a given partitioning, regardless of row order within partitions.
    """
    return _with_row_ids(documents).mapInArrow(
        pickle_by_value(_make_partition_packer(tokenizer_path, tiers, end_id)),
        _PIECE_SCHEMA,
    )


def pack_into_steps(
    documents: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = LENGTH_TIERS,
    end_id: int = 0,
    ranks: int = 8,
    tokens_per_rank: int = 8192,
) -> DataFrame:
    """Pack as in ``pack_documents``, adding each sequence's ``step`` within its tier and its training ``rank``.

    Steps are filled and assigned to ranks as in ``balance_steps``, and only a tier's last step can be partial,
    but step ids are not contiguous. Less than one step is shuffled per block, lane and tier.
    """
    packer = _make_partition_packer(tokenizer_path, tiers, end_id)
    assign_steps = partial(_assign_full_steps, ranks, tokens_per_rank)
    schema = f"{_PIECE_SCHEMA}, step long, rank int"
    pieces = stored(
        _with_row_ids(documents).mapInArrow(
            pickle_by_value(lambda batches: map(assign_steps, packer(batches))), schema
        )
    )
    remainder = with_steps(
        pieces.where("step IS NULL").drop("step", "rank"), ranks, tokens_per_rank
    )
    return pieces.where("step IS NOT NULL").union(
        remainder.withColumn("step", F.col("step") + _FIRST_SHARED_STEP)
    )


def arrange_sequences(
    documents: Sequence[Piece], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield ``(tier, pieces)`` for each packed sequence. All but the last are exactly full."""
    tier_sizes = sorted(set(tiers), reverse=True)
    pool = []
    for length, row, _ in documents:
        remainder = length % tier_sizes[0]
        yield from (
            (tier_sizes[0], [Piece(tier_sizes[0], row, start)])
            for start in range(0, length - remainder, tier_sizes[0])
        )
        if remainder:
            pool.append(Piece(remainder, row, length - remainder))
    pool.sort()
    for size, next_size in zip(tier_sizes, [*tier_sizes[1:], 0]):
        split_index = bisect_left(pool, (next_size + 1,))
        bins = _best_fit_decreasing(pool[split_index:], size)
        pool = pool[:split_index]
        yield from _fill_gaps(bins, pool, tier_sizes)


def with_steps(
    pieces: DataFrame, ranks: int = 8, tokens_per_rank: int = 8192
) -> DataFrame:
    """Materialize the pieces and add each sequence's ``step`` within its tier and its training ``rank``.

    This shuffles the pieces. A data loader that can fetch sequences by id only needs ``balance_steps``.
    """
    pieces = stored(pieces)
    schedule = balance_steps(pieces, ranks, tokens_per_rank).select(
        "sequence_id", "step", "rank"
    )
    return pieces.join(schedule.hint("shuffle_hash"), "sequence_id").select(
        *pieces.columns, "step", "rank"
    )


def balance_steps(
    pieces: DataFrame, ranks: int = 8, tokens_per_rank: int = 8192
) -> DataFrame:
    """Return a ``sequence_id, tier, cost, step, rank`` schedule that balances attention cost across ranks.

    A sequence's cost is the sum of its squared piece lengths. Each step takes sequences of similar cost
    from one tier and assigns them to ranks in snake order. Only a tier's last step can be partial.
    Steps are numbered by cost, so a trainer should iterate over them in random order.
    """
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.expr("sum(length * length) AS cost")
    )
    ordered = with_position(
        sequences, ["cost", F.xxhash64("sequence_id"), "sequence_id"], ["tier"]
    )
    snake_position = f"(position - 1) % {2 * ranks:d}"
    return ordered.selectExpr(
        *sequences.columns,
        f"(position - 1) div ({ranks:d} * greatest({tokens_per_rank:d} div tier, 1)) AS step",
        f"int(least({snake_position}, {2 * ranks - 1:d} - {snake_position})) AS rank",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded sequences, returning ``sequence_id, tier, ids, lengths, doc_ids``."""
    grouped = pieces.groupBy("sequence_id", "tier").agg(
        F.expr(
            "sort_array(collect_list(struct(offset, ids, length, doc_id))) AS pieces"
        )
    )
    return grouped.selectExpr(
        "sequence_id",
        "tier",
        "aggregate(pieces.ids, binary(''), (whole, part) -> concat(whole, part)) AS ids",
        "pieces.length AS lengths",
        "pieces.doc_id AS doc_ids",
    )


def _with_row_ids(documents: DataFrame) -> DataFrame:
    ordered = documents.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("row_id", F.monotonically_increasing_id())


def _make_partition_packer(
    tokenizer_path: str, tiers: Sequence[int], end_id: int
) -> Callable:
    """Return a function that packs a partition, yielding one batch of pieces per block and lane."""
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive lengths")
    encoder = Encoder(tokenizer_path)
    block_bytes = BLOCK_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.start()
        end_token = np.array([end_id], "<u4")
        next_sequence_id = None
        for block in iter_blocks(batches, block_bytes):
            # Row ids and sequence ids both increment from the same partition-specific offset.
            first_row_id = block["row_id"][0].as_py()
            next_sequence_id = next_sequence_id or first_row_id
            ids = [
                np.concatenate([encode(text), end_token])
                for text in block["text"].to_pylist()
            ]
            for lane in filter(
                None, _split_into_lanes(block["doc_id"].to_pylist(), ids)
            ):
                sequences = list(arrange_sequences(lane, tiers))
                yield _build_piece_batch(
                    block["doc_id"], ids, sequences, first_row_id, next_sequence_id
                )
                next_sequence_id += len(sequences)

    return pack_partition


def _assign_full_steps(
    ranks: int, tokens_per_rank: int, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    """Add ``step, rank``, leaving them null for each tier's lowest-cost sequences that do not fill a step."""
    sequence_ids, first_piece, sequence_index = np.unique(
        pieces["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    tiers = pieces["tier"].to_numpy()[first_piece]
    costs = np.bincount(sequence_index, pieces["length"].to_numpy() ** 2)
    # Break ties randomly so that the full windows of a long document do not all land in the same step.
    by_cost = np.lexsort(
        (np.random.default_rng(0).permutation(len(sequence_ids)), -costs)
    )
    step = np.full(len(sequence_ids), -1)
    rank = np.full(len(sequence_ids), -1, np.int32)
    for tier in np.unique(tiers):
        tier_indices = by_cost[tiers[by_cost] == tier]
        step_size = ranks * max(tokens_per_rank // tier, 1)
        full_steps = tier_indices[
            : len(tier_indices) - len(tier_indices) % step_size
        ].reshape(-1, step_size)
        snake_position = np.arange(step_size) % (2 * ranks)
        step[full_steps], rank[full_steps] = sequence_ids[
            full_steps[:, :1]
        ], np.minimum(snake_position, 2 * ranks - 1 - snake_position)
    for name, values in (
        ("step", step[sequence_index]),
        ("rank", rank[sequence_index]),
    ):
        pieces = pieces.append_column(name, pa.array(values, mask=values < 0))
    return pieces


def _split_into_lanes(
    doc_ids: list[int | None], ids: list[np.ndarray]
) -> list[list[Piece]]:
    lanes = [[] for _ in range(N_LANES)]
    copy_index = 0
    for row, doc_id in enumerate(doc_ids):
        copy_index = copy_index + 1 if row and doc_id == doc_ids[row - 1] else 0
        lanes[copy_index % N_LANES].append(Piece(len(ids[row]), row, 0))
    return lanes


def _best_fit_decreasing(
    sorted_pieces: list[Piece], capacity: int
) -> list[tuple[int, list[Piece]]]:
    """Bin-pack pieces given in ascending length order. Return ``(gap, pieces)`` per bin, sorted by gap."""
    bins, gaps = [], []
    for piece in reversed(sorted_pieces):
        best_fit = bisect_left(gaps, (piece.length,))
        if best_fit == len(gaps):
            gaps.append((capacity, len(bins)))
            bins.append([])
        gap, bin_index = gaps.pop(best_fit)
        bins[bin_index].append(piece)
        insort(gaps, (gap - piece.length, bin_index))
    return [(gap, bins[bin_index]) for gap, bin_index in gaps]


def _fill_gaps(
    bins: list[tuple[int, list[Piece]]], pool: list[Piece], tier_sizes: list[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Fill each bin's gap from the pool of shorter pieces, then from the emptiest bins once the pool is exhausted."""
    donor_pieces, n_processed = [], 0
    while n_processed < len(bins):
        gap, pieces = bins[n_processed]
        n_processed += 1
        while gap and (pool or donor_pieces or n_processed < len(bins)):
            if not pool and not donor_pieces:
                donor_pieces = sorted(bins.pop()[1])
            pieces.append(_take_best_fit(pool or donor_pieces, gap))
            gap -= pieces[-1].length
        yield _select_tier(pieces, tier_sizes), pieces
    if donor_pieces:
        yield _select_tier(donor_pieces, tier_sizes), donor_pieces


def _take_best_fit(pool: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits the gap. If none fits, split the longest piece and return its prefix."""
    n_fitting = bisect_left(pool, (gap + 1,))
    if n_fitting:
        return pool.pop(n_fitting - 1)
    length, row, start = pool.pop()
    insort(pool, Piece(length - gap, row, start + gap))
    return Piece(gap, row, start)


def _select_tier(pieces: list[Piece], tier_sizes: list[int]) -> int:
    length = sum(piece.length for piece in pieces)
    return min(size for size in tier_sizes if size >= length)


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: list[np.ndarray],
    sequences: list,
    first_row_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    numeric_rows, token_slices = [], []
    for sequence_id, (tier, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for length, row, start in pieces:
            numeric_rows.append(
                (
                    first_row_id + row,
                    start,
                    length,
                    len(ids[row]),
                    sequence_id,
                    offset,
                    tier,
                )
            )
            token_slices.append(ids[row][start : start + length])
            offset += length
    columns = dict(zip(_NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T))
    packed_ids = to_binary_array(
        np.concatenate(token_slices, dtype="<u4"), lengths_to_offsets(columns["length"])
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(columns["row_id"] - first_row_id),
            **columns,
            "ids": packed_ids,
        }
    )
