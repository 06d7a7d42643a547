"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a shingle's hash select its bucket. Each bucket's minimum hash is compressed into
a 16-bit register holding the number of leading zeros and the ten bits after the first set bit. Empty
buckets copy another bucket's register and are flagged as densified (Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing", 2017), so LSH banding works for short texts as well as long ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jsoncells.llm.batches import lengths_to_offsets, segment_sums

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10
N_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")
DENSIFIED_FLAG = 1 << (ZERO_BITS + MANTISSA_BITS)

_FRACTION_BITS = 48


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields a single shingle; a text with no words yields none.
    """
    hashes, offsets = _hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries and short texts still fill one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        shingles = _mix_hashes(shingles + padded[i : i + len(shingles)])
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    stops = starts + np.maximum(lengths - shingle_size + 1, lengths > 0)
    return [
        _deduplicate_sorted(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def sketch(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set. All registers of an empty set are flagged as densified."""
    hashes = np.concatenate(shingle_sets)
    register_idx = np.repeat(
        np.arange(len(shingle_sets)) * N_BUCKETS,
        [len(shingles) for shingles in shingle_sets],
    )
    register_idx += (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_hash_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_hash_idx] << BUCKET_BITS >> (64 - _FRACTION_BITS) | 1).astype(
            np.float64
        )
    )
    leading_zeros = np.minimum(_FRACTION_BITS - exponent, 2**ZERO_BITS - 1)
    registers = np.full(len(shingle_sets) * N_BUCKETS, DENSIFIED_FLAG, REGISTER_DTYPE)
    registers[register_idx[min_hash_idx]] = leading_zeros << MANTISSA_BITS | (
        (2 * fraction - 1) * 2**MANTISSA_BITS
    ).astype(np.int64)
    return _densify(registers.reshape(-1, N_BUCKETS))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate one set's Jaccard similarity to several others, corrected for chance collisions.

    Returns the estimates and the number of occupied buckets that each is based on.
    """
    is_occupied = registers < DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_occupied, axis=1)
    n_occupied = np.count_nonzero(
        (other_registers < DENSIFIED_FLAG) | is_occupied, axis=1
    )
    distinct_sizes, inverse_idx = np.unique(other_sizes, return_inverse=True)
    return (
        n_matches - expected_collisions(size, distinct_sizes)[inverse_idx]
    ) / n_occupied, n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, with the set's size per bucket as its rate.
    The product of the two densities is integrated between consecutive powers of two and weighted by the
    width of one mantissa step.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes[:, None] / N_BUCKETS
    combined_rates = rate + other_rates
    lower_bounds = 0.5 ** np.arange(1, 2**ZERO_BITS + 1)
    overlap = (
        rate
        * other_rates
        / combined_rates
        * (
            np.exp(-combined_rates * lower_bounds)
            - np.exp(-2 * combined_rates * lower_bounds)
        )
    )
    return N_BUCKETS * overlap @ (lower_bounds / 2**MANTISSA_BITS)


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the most registers per LSH band that meet the false negative limit at the given similarity."""
    widths = range(N_BUCKETS // 8, 0, -1)
    return next(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (N_BUCKETS // width)
            <= max_false_negative_rate
        ),
        1,
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_indices = words.indices.to_numpy()
    is_word = word_indices != words.dictionary.index(b"").as_py()
    return hashes[word_indices[is_word]], lengths_to_offsets(
        segment_sums(is_word, word_lists.offsets.to_numpy())
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 32
    return values


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_idx = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_idx) if len(duplicate_idx) else values


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence."""
    pair_ids = np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64).reshape(
        N_BUCKETS, N_BUCKETS
    )
    probe_order = np.argsort(_mix_hashes(_mix_hashes(_mix_hashes(pair_ids))), axis=1).T
    is_empty = registers == DENSIFIED_FLAG
    rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for source_buckets in probe_order:
        candidates = registers[rows, source_buckets[buckets]]
        is_occupied = candidates < DENSIFIED_FLAG
        registers[rows[is_occupied], buckets[is_occupied]] = (
            candidates[is_occupied] | DENSIFIED_FLAG
        )
        rows = rows[~is_occupied]
        buckets = buckets[~is_occupied]
    return registers
