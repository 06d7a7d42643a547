"""Exact top-k search by inner product, with one ball tree per shard of the vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so a task holds one shard and
one block regardless of data skew. The shards are searched in waves of increasing size. After each wave,
each query's current kth result becomes its lower bound for all trees in the next wave: they prune
against it from the root, and return only results that outrank it.

Every shard is paired with every block. To limit shuffle volume, both are serialized as single rows of
downcast integers, and their size scales with the data up to the memory limit of a task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.ball_tree import (
    NO_ID,
    NO_SCORE,
    TopKSearch,
    serialize_arrays,
    build_ball_tree,
    from_bytes,
    downcast_integers,
    to_bytes,
    deserialize_arrays,
)
from jsoncells.llm.batches import pickle_by_value
from jsoncells.operators.ranking import top_k_per_group
from jsoncells.workspace import stored

# Target number of vector components per shard and per query block, for small inputs.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**18
# Past ENOUGH_PARTS partitions, their size grows instead, by at most MAX_PART_GROWTH times to bound task memory.
ENOUGH_PARTS, MAX_PART_GROWTH = 16, 8
# Each wave multiplies the total number of searched shards by this factor.
WAVE_GROWTH_FACTOR = 8

_ROW_OVERHEAD_VALUES = 16
_RESULT_FIELDS = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``vec_id, vector``, mapping each component x to ``floor(scale * x)``.

    Drops rows with a null id, and embeddings that are null or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector.
    """
    return (
        embeddings.where(
            "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(
                F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
            ).alias("vector")
        )
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantize``, and are read once. Ties are broken by
    the smaller id, and a query never matches the vector with its own id. Missing components are
    treated as 0, and scores are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        stored(df.select("vec_id", "vector")) for df in (vectors, queries)
    )
    n_shards = _choose_partition_count(vectors, SHARD_VALUES)
    n_blocks = _choose_partition_count(queries, BLOCK_VALUES)
    trees = stored(
        vectors.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pickle_by_value(_build_shard_tree), "shard long, tree binary")
    )
    queries = queries.selectExpr(
        "vec_id AS query_id", "vector", f"pmod(xxhash64(vec_id), {n_blocks}) AS block"
    )
    top_k = queries.selectExpr(
        "query_id", "1 AS position", "0L AS vec_id", "0L AS score"
    ).limit(0)
    n_searched = 0
    while n_searched < n_shards:
        wave = range(n_searched, min(n_shards, max(1, n_searched * WAVE_GROWTH_FACTOR)))
        lower_bounds = top_k.where(f"position = {k:d}").selectExpr(
            "query_id", "score AS floor", "vec_id AS floor_id"
        )
        query_blocks = (
            queries.join(lower_bounds, "query_id", "left")
            .groupBy("block")
            .applyInArrow(
                pickle_by_value(_serialize_query_block), "block long, queries binary"
            )
            .withColumn("shard", _explode_range(wave))
        )
        wave_trees = trees.where(F.col("shard").between(wave[0], wave[-1])).withColumn(
            "block", _explode_range(range(n_blocks))
        )
        wave_results = (
            query_blocks.groupBy("shard", "block")
            .cogroup(wave_trees.groupBy("shard", "block"))
            .applyInArrow(
                pickle_by_value(partial(_search_shard, k)),
                "query_id long, vec_id long, score long",
            )
        )
        candidates = wave_results.unionByName(top_k.drop("position"))
        top_k = stored(
            top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
        n_searched = wave.stop
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _choose_partition_count(vectors: DataFrame, values_per_partition: int) -> int:
    total_values = vectors.agg(F.sum(F.size("vector") + _ROW_OVERHEAD_VALUES)).first()[
        0
    ]
    base_partition_count = math.ceil((total_values or 1) / values_per_partition)
    return max(
        min(base_partition_count, ENOUGH_PARTS),
        math.ceil(base_partition_count / MAX_PART_GROWTH),
    )


def _explode_range(numbers: range) -> Column:
    return F.expr(f"explode(sequence({numbers[0]}L, {numbers[-1]}L))")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    tree = build_ball_tree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
    return pa.table({"shard": shard["shard"][:1], "tree": [to_bytes(tree)]})


def _serialize_query_block(block: pa.Table) -> pa.Table:
    queries = serialize_arrays(
        own_ids=block["query_id"].to_numpy(),
        queries=downcast_integers(_to_matrix(block["vector"])),
        floors=block["floor"].fill_null(NO_SCORE).to_numpy(),
        floor_ids=block["floor_id"].fill_null(NO_ID).to_numpy(),
    )
    return pa.table({"block": block["block"][:1], "queries": [queries]})


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.schema(_RESULT_FIELDS).empty_table()
    search = TopKSearch(k=k, **deserialize_arrays(block["queries"][0].as_py()))
    return pa.table(
        list(search.run(from_bytes(shard["tree"][0].as_py()))),
        schema=pa.schema(_RESULT_FIELDS),
    )
