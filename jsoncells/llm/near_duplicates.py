"""Near-duplicate detection using HyperMinHash LSH for candidates and exact Jaccard similarity for verification.

1. Documents with identical shingle sets are linked to the smallest doc_id, which becomes their representative.
2. Documents that match on a band of registers share an LSH bucket. Overlapping buckets are merged into
   a candidate group (hub), so each document is sent to a few tasks rather than one per band.
3. Each task processes a tile of at most two blocks of a hub. It estimates similarities from the registers,
   verifies the likely pairs, and emits only edges that merge two of its components, never all pairs.
4. A hub too large for one block is first partitioned by two independent hashes, which connects a dense
   cluster of any size in linear time. Only documents outside its largest component are then compared with
   all other blocks, so a pair that shares a bucket is skipped only if it is already connected.

Text is shuffled only for documents that share a bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.batches import (
    to_byte_buffer,
    map_blocks,
    lengths_to_offsets,
    to_binary_array,
    pickle_by_value,
    segment_sums,
)
from jsoncells.llm.expressions import sanitize_text, wrap_original_row
from jsoncells.llm.hyperminhash import (
    N_BUCKETS,
    REGISTER_DTYPE,
    choose_band_width,
    estimate_jaccard,
    compute_shingle_sets,
    sketch,
)
from jsoncells.operators.components import find_connected_components
from jsoncells.operators.joins import (
    SaltingPlan,
    broadcast_or_salted_join,
    bloom_prefilter,
)
from jsoncells.workspace import checkpoint, stored

# Each hub is split into BLOCKS_PER_HUB blocks, or fewer or more as needed to respect the block size limits.
MIN_BLOCK_BYTES = 2**20
MAX_BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_HUB = 16
# Skip exact verification when a pair's estimate is this many standard errors below the threshold.
STANDARD_ERRORS = 5

_ROW_OVERHEAD_BYTES = 2048
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_EDGE_SCHEMA = "node long, parent long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    LSH bands are sized so that the false negative rate is at most about ``miss_rate`` for pairs exactly
    at the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )

    def holds(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )

    def is_plausible(self, estimates: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        threshold = self.percent / 100
        margin = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        return estimates >= threshold - margin


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    Each connected component is identified by its smallest doc_id, and that document is kept. Rows with
    a null id, null text or no words never match and are always kept. Rows that share an id are treated
    as one document, with the combined edges of all its texts.
    """
    sketches, roots = _find_components(documents, similarity or SimilarityConfig())
    return (
        sketches.select("doc_id", "n_shingles")
        .join(roots, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the original rows kept by ``cluster_near_duplicates``, with one row per non-null doc_id."""
    sketches, roots = _find_components(documents, similarity or SimilarityConfig())
    retained = broadcast_or_salted_join(
        wrap_original_row(documents, *_row_key()),
        roots.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    duplicate_ids = checkpoint(
        sketches.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .drop("count")
    )
    if not duplicate_ids.count():
        return retained.select("original.*")
    unique_rows, duplicate_rows = (
        broadcast_or_salted_join(retained, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.expr("min_by(original, text_hash) AS original")
    )
    return unique_rows.select("original.*").union(deduplicated.select("original.*"))


def _row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _find_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and ``doc_id, root`` for each document connected to a smaller id."""
    texts = documents.select(*_row_key(), sanitize_text())
    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, registers binary"
    sketches = stored(map_blocks(texts, partial(_sketch_block, similarity), schema))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = checkpoint(
        _min_id_per_duplicate_key(valid_sketches, "set_hash", "first").drop("n_rows")
    )
    with_canonical_id = broadcast_or_salted_join(
        valid_sketches, canonical_ids, ["set_hash"], "left"
    )
    representatives = with_canonical_id.where("first IS NULL OR first = doc_id").select(
        *_ROW_KEY_COLUMNS, "registers"
    )
    near_match_edges = _find_verified_edges(
        _assign_hubs(representatives, similarity), representatives, texts, similarity
    )
    exact_match_edges = with_canonical_id.where("first < doc_id").selectExpr(
        "doc_id AS node", "first AS parent"
    )
    return sketches, find_connected_components(
        near_match_edges.union(exact_match_edges)
    ).toDF("doc_id", "root")


def _min_id_per_duplicate_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum doc_id (as ``name``) and ``n_rows`` for each ``key`` shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(name),
        F.expr("max(doc_id) AS largest"),
        F.expr("count(*) AS n_rows"),
    )
    return id_ranges.where(F.col(name) < F.col("largest")).drop("largest")


def _assign_hubs(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``hub, doc_id`` assignments such that any two documents in the same LSH bucket share a hub."""
    band_width = choose_band_width(similarity.percent / 100, similarity.miss_rate)
    n_bytes = band_width * REGISTER_DTYPE.itemsize
    buckets = sketches.selectExpr(
        "*", f"explode(sequence(0, {N_BUCKETS // band_width - 1})) AS band"
    ).selectExpr(
        "doc_id",
        f"xxhash64(band, substring(registers, band * {n_bytes} + 1, {n_bytes})) AS bucket",
    )
    leaders = checkpoint(_min_id_per_duplicate_key(buckets, "bucket", "leader"))
    salting = SaltingPlan(leaders, ["bucket"], counts="n_rows")
    shared_buckets = salting.join(
        bloom_prefilter(buckets, leaders, ["bucket"]), leaders.drop("n_rows")
    )
    doc_leaders = checkpoint(shared_buckets.select("leader", "doc_id").distinct())
    # Follow leaders for one hop only; going further would chain unrelated buckets into one giant hub.
    leader_hubs = checkpoint(
        doc_leaders.where("leader < doc_id")
        .groupBy("doc_id")
        .agg(F.min("leader"))
        .toDF("leader", "hub")
    )
    hubs = broadcast_or_salted_join(doc_leaders, leader_hubs, ["leader"], "left")
    return checkpoint(
        hubs.selectExpr("coalesce(hub, leader) AS hub", "doc_id").distinct()
    )


def _find_verified_edges(
    hubs: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within each hub."""
    candidate_sketches = stored(sketches.join(hubs, "doc_id", "left_semi").distinct())
    candidates = stored(
        bloom_prefilter(texts, candidate_sketches, ["doc_id"])
        .dropDuplicates(_ROW_KEY_COLUMNS)
        .join(candidate_sketches, _ROW_KEY_COLUMNS)
        .selectExpr(
            "doc_id",
            "registers",
            "text",
            f"octet_length(text) + {_ROW_OVERHEAD_BYTES} AS n_bytes",
        )
    )
    members = checkpoint(
        hubs.join(
            candidates.groupBy("doc_id").agg(F.expr("sum(n_bytes) AS n_bytes")),
            "doc_id",
        )
    )
    oversized_hubs = checkpoint(
        members.groupBy("hub")
        .agg(F.expr("sum(n_bytes) AS hub_bytes"))
        .where(f"hub_bytes > {MIN_BLOCK_BYTES}")
        .withColumn(
            "block_bytes",
            F.expr(f"greatest(hub_bytes / {BLOCKS_PER_HUB}, {MIN_BLOCK_BYTES})"),
        )
        .withColumn("block_bytes", F.expr(f"least(block_bytes, {MAX_BLOCK_BYTES})"))
    )
    members = broadcast_or_salted_join(members, oversized_hubs, ["hub"], "left")

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(similarity, tile)

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.join(candidates.drop("n_bytes"), "doc_id").withColumn(
            "other", F.explode("others")
        )
        keyed = tile_rows.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        grouped = keyed.drop("others", "other").groupBy("hub", "low", "high")
        return checkpoint(
            grouped.applyInArrow(pickle_by_value(process_tile), _EDGE_SCHEMA)
        )

    edges = find_edges(_build_hash_tiles(members))
    if not oversized_hubs.count():
        return edges
    edges = find_connected_components(edges)
    return edges.union(
        find_edges(_build_residual_tiles(members.where("hub_bytes IS NOT NULL"), edges))
    )


def _build_hash_tiles(members: DataFrame) -> DataFrame:
    """Build single-block tiles: one per small hub, and two independent hash partitionings per oversized hub."""
    return (
        members.selectExpr(
            "hub", "doc_id", "coalesce(ceil(hub_bytes / block_bytes), 1) AS n_blocks"
        )
        .selectExpr("*", "explode(sequence(0, int(n_blocks > 1))) AS deal")
        .withColumn(
            "block", F.expr("deal * n_blocks + pmod(xxhash64(doc_id, deal), n_blocks)")
        )
        .selectExpr(
            "hub", "doc_id", "doc_id AS component", "block", "array(block) AS others"
        )
    )


def _build_residual_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare documents outside a hub's largest component with each other and that component."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_components = checkpoint(
        with_roots.withColumn("component", F.coalesce("root", "doc_id"))
    )
    largest_components = checkpoint(
        with_components.groupBy("hub", "component")
        .agg(F.expr("sum(n_bytes) AS core_bytes"))
        .groupBy("hub")
        .agg(F.expr("max(struct(core_bytes, component AS core)) AS largest"))
        .select("hub", "largest.*")
    )
    return (
        broadcast_or_salted_join(with_components, largest_components, ["hub"])
        .where("core_bytes < hub_bytes")
        .withColumn("n_loose", F.expr("ceil((hub_bytes - core_bytes) / block_bytes)"))
        .withColumn("n_core", F.expr("ceil(core_bytes / block_bytes)"))
        .selectExpr(
            "hub",
            "doc_id",
            "component",
            "if(component = core, n_loose + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_loose)) AS block",
            "sequence(0L, n_loose + if(component = core, 0, n_core) - 1) AS others",
        )
    )


def _sketch_block(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = compute_shingle_sets(block["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "registers": to_binary_array(
                sketch(shingle_sets).ravel(),
                np.arange(len(shingle_sets) + 1) * N_BUCKETS,
            ).cast(pa.binary()),
        }
    )


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the similar pairs between the tile's low and high blocks."""
    tile = tile.sort_by(
        [("block", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
    )
    doc_ids = tile["doc_id"].to_pylist()
    block_ids = tile["block"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    registers = (
        to_byte_buffer(tile["registers"].combine_chunks())[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, N_BUCKETS)
    )
    shingles = _SharedShingles(
        compute_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    )
    sizes = shingles.sizes
    high_start = np.searchsorted(block_ids, tile["high"][0].as_py())
    edges = []
    for row in range(np.searchsorted(block_ids, tile["low"][0].as_py(), "right")):
        remaining = slice(max(row + 1, high_start), None)
        can_match = similarity.holds(
            np.minimum(shingles.n_shared[row], shingles.n_shared[remaining]),
            sizes[row],
            sizes[remaining],
        )
        candidates = remaining.start + np.flatnonzero(
            can_match & (component_ids[remaining] != component_ids[row])
        )
        if not len(candidates):
            continue
        estimates = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[similarity.is_plausible(*estimates)]
        for other in candidates[
            similarity.holds(
                shingles.in_common(row, candidates), sizes[row], sizes[candidates]
            )
        ]:
            if component_ids[other] != component_ids[row]:
                component_ids[component_ids == component_ids[other]] = component_ids[
                    row
                ]
                edges.append(
                    (
                        max(doc_ids[row], doc_ids[other]),
                        min(doc_ids[row], doc_ids[other]),
                    )
                )
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


class _SharedShingles:
    """A tile's shingle sets, dictionary-encoded and filtered to shingles that occur in more than one set."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self.n_shared = segment_sums(is_shared, lengths_to_offsets(self.sizes))
        self._numbers = np.split(
            shingle_ids[is_shared].astype(np.int32), np.cumsum(self.n_shared)[:-1]
        )
        self._marks = np.zeros(len(doc_freqs), bool)

    def in_common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the set at ``row`` and each set in ``other_rows``."""
        if not len(other_rows):
            return other_rows
        self._marks[self._numbers[row]] = True
        matches = self._marks[
            np.concatenate([self._numbers[other] for other in other_rows.tolist()])
        ]
        self._marks[self._numbers[row]] = False
        return segment_sums(matches, lengths_to_offsets(self.n_shared[other_rows]))
