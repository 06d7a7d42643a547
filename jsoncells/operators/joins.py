"""Skew-aware joins using salting, broadcasting and Bloom filters."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is treated as skewed and spread over several tasks.
HOT_KEY_ROWS = 10_000
# Maximum size of any data broadcast to the executors.
BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 32
# The Bloom filter sets this many bits of one 64-bit word per key. Four keys per word give a 0.5 percent false
# positive rate; with more than 32, most non-matching keys would pass.
_BLOOM_BITS = 4
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_WORDS_PER_PAGE = 256


def find_skewed_keys(
    df: DataFrame, on: Sequence[str], pairwise: bool = False, counts: str = "1"
) -> dict[int, int]:
    """Map the ``xxhash64`` of each skewed key to the number of shards it should be split into.

    With P shuffle partitions only the top P keys by weight are collected: any other key is smaller than
    an average partition. With ``pairwise``, a key's weight is its row count squared, as in a self-join.
    If the keys are already counted, pass that aggregate as ``df`` and its count column as ``counts``.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = (
        df.groupBy(F.expr(_key_hash(on)))
        .agg(F.expr(f"pow(sum({counts}), {2 if pairwise else 1}) AS weight"))
        .where(f"weight > {HOT_KEY_ROWS}")
        .orderBy(F.desc("weight"))
        .take(n_partitions)
    )
    return {
        key_hash: min(4 * n_partitions, math.ceil(weight / HOT_KEY_ROWS))
        for key_hash, weight in skewed_keys
    }


class SaltingPlan:
    """A plan for salting the join keys that ``find_skewed_keys`` detects in ``df``.

    ``split`` assigns the rows of a skewed key to shards, ``copy`` replicates the other side's rows for
    each shard, and the two are joined on ``keys``. Both are no-ops when no keys are skewed.
    """

    def __init__(
        self,
        df: DataFrame,
        on: Sequence[str],
        pairwise: bool = False,
        counts: str = "1",
    ):
        shard_counts = find_skewed_keys(df, on, pairwise, counts)
        self.keys = [*on, "_shard"] if shard_counts else list(on)
        self._hash = _key_hash(on)
        self._shards = None
        if shard_counts:
            table = pa.table(
                {
                    "_key_hash": list(shard_counts),
                    "_shards": list(shard_counts.values()),
                }
            )
            self._shards = F.broadcast(df.sparkSession.createDataFrame(table))

    def split(self, df: DataFrame) -> DataFrame:
        """Assign distinct rows to shards by content hash, so the salt is deterministic across task retries."""
        hashable_cols = ", ".join(
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        return self._with_shard(
            df, f"pmod(xxhash64({hashable_cols}), coalesce(_shards, 1))"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        return self._with_shard(df, "explode(sequence(0L, coalesce(_shards, 1) - 1))")

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the salted ``left`` to the replicated ``right``. Supports inner, left, semi and anti joins."""
        return (
            self.split(left)
            .join(self.copy(right), [*self.keys, *also_on], how)
            .drop("_shard")
        )

    def _with_shard(self, df: DataFrame, shard: str) -> DataFrame:
        if self._shards is None:
            return df
        with_shard_counts = df.selectExpr("*", self._hash).join(
            self._shards, "_key_hash", "left"
        )
        return with_shard_counts.selectExpr(*df.columns, f"{shard} AS _shard")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairwise: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the skewed keys of ``left`` across multiple tasks.

    Adaptive query execution cannot split a join whose other side is an aggregate on the join key, which
    is the usual case here. ``left`` is read twice, so it should be cheap to compute or checkpointed.
    """
    return SaltingPlan(left, on, pairwise).join(left, right, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is at most ``BROADCAST_BYTES``."""
    size_exprs = [f"coalesce(octet_length(string({name})), 0)" for name in df.columns]
    size_bytes = (
        df.selectExpr(f"sum({' + '.join(size_exprs)} + {_ROW_OVERHEAD_BYTES})").first()[
            0
        ]
        or 0
    )
    return size_bytes <= BROADCAST_BYTES


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``right`` fits in ``BROADCAST_BYTES``; otherwise fall back to ``salted_join``."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on), how)
    return salted_join(left, right, on, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys``: broadcast them if small, else prefilter to reduce the shuffle."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return salted_join(
        bloom_prefilter(df, keys, keys.columns), keys, keys.columns, "left_semi"
    )


def bloom_prefilter(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df``, before any shuffle, to a superset of the rows whose key occurs in ``wanted``.

    Broadcasts a Bloom filter of the ``wanted`` keys, capped at ``BROADCAST_BYTES``. If the keys would saturate
    the filter, all rows are kept. The caller must follow up with an exact join either way.
    """
    n_keys = wanted.count()
    n_pages = min(
        n_keys // (_FEWEST_KEYS_PER_WORD * _WORDS_PER_PAGE) + 1,
        BROADCAST_BYTES // (8 * _WORDS_PER_PAGE),
    )
    n_words = n_pages * _WORDS_PER_PAGE
    if n_keys >= n_words * _MOST_KEYS_PER_WORD:
        return df
    word_index = f"pmod(shiftright(_key_hash, {6 * _BLOOM_BITS}), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS)
    )
    bloom_pages = (
        wanted.selectExpr(_key_hash(on))
        .selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
        .union(df.sparkSession.range(n_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word div {_WORDS_PER_PAGE} AS _page"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
    )
    return (
        df.selectExpr("*", _key_hash(on))
        .join(
            F.broadcast(bloom_pages),
            F.expr(f"_page = {word_index} div {_WORDS_PER_PAGE}"),
        )
        .where(f"({bitmask}) & ~_words[int({word_index} % {_WORDS_PER_PAGE})] = 0")
        .drop("_key_hash", "_page", "_words")
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)}) AS _key_hash"
