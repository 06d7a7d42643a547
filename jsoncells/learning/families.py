"""Cluster records with similar fields, using k-means on key presence.

Records with the same key set (their shape) collapse into one weighted point. Cluster centres are stored
as a sparse table over all keys, and a join assigns each shape to the nearest one. Initialization follows
k-means|| (Bahmani et al., "Scalable K-Means++", 2012): a few sampling rounds split the shapes into many
small clusters, and only the Gram matrix of their centres is collected to the driver to merge them into k.
Lloyd iterations then run on Spark until convergence.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions.keys import content_key
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import SaltingPlan, broadcast_or_salted_join
from jsoncells.workspace import checkpoint

SEEDING_ROUNDS = 2
# Each seeding round samples OVERSAMPLING * k shapes, weighted by their contribution to the k-means cost.
OVERSAMPLING = 6
KMEANS_RESTARTS = 20
# Stop iterating when the relative decrease in cost falls below this threshold.
TOLERANCE = 1e-4

_SHAPE_KEY_EXPR = f"{content_key('to_json(fields)')} AS shape"


@dataclass(frozen=True)
class Centroids:
    """Sparse cluster centres.

    ``shares`` has ``cluster_id, key, share``, where ``share`` is the fraction of the cluster's records
    that have the key. ``spread`` is the k-means cost (within-cluster sum of squares).
    """

    shares: DataFrame
    sizes: dict[int, int]
    squared_norms: dict[int, float]
    spread: float


def cluster_shapes(records_df: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster ``row_key, fields`` rows; return each record's ``cluster_id`` and each cluster's size and common keys.

    A key is listed in ``usual_keys`` if at least half of the cluster's records have it.
    """
    records_df = checkpoint(records_df)
    labels_df, centres = fit_shape_clusters(count_by_key(records_df, "fields"), k)
    record_shapes_df = records_df.selectExpr("row_key", _SHAPE_KEY_EXPR)
    clustered_df = broadcast_or_salted_join(
        record_shapes_df, labels_df.select("shape", "cluster_id"), ["shape"]
    )
    common_keys = F.expr(
        "sort_array(collect_list(if(share >= 0.5, key, NULL))) AS usual_keys"
    )
    return clustered_df.drop("shape"), centres.shares.groupBy(
        "cluster_id", "n_records"
    ).agg(common_keys)


def fit_shape_clusters(shapes_df: DataFrame, k: int) -> tuple[DataFrame, Centroids]:
    """Assign a ``cluster_id`` in ``[0, k)`` to each distinct ``fields`` value, weighted by its record count ``n``."""
    labels_df = checkpoint(
        shapes_df.selectExpr(
            _SHAPE_KEY_EXPR,
            "fields",
            "n",
            "0 AS cluster_id",
            "size(fields) + 1D AS distance",
        )
    )
    if labels_df.isEmpty():
        return labels_df, _compute_centroids(labels_df)
    salting_plan = SaltingPlan(_members(labels_df), ["key"])
    labels_df = _merge_clusters(_seed_clusters(labels_df, k, salting_plan), k)
    centres = _compute_centroids(labels_df)
    prev_cost = math.inf
    while centres.spread < (1 - TOLERANCE) * prev_cost:
        labels_df = _assign_clusters(labels_df, centres, salting_plan)
        centres, prev_cost = _compute_centroids(labels_df), centres.spread
    return labels_df, centres


def _members(shapes_df: DataFrame) -> DataFrame:
    return shapes_df.selectExpr("shape", "explode(fields) AS key")


def _lookup_by_cluster_id(values: dict[int, float], kind: str) -> str:
    literals = ", ".join(
        f"{kind}('{values.get(cluster, 0)}')"
        for cluster in range(max(values, default=0) + 1)
    )
    return f"array({literals})[cluster_id]"


def _compute_centroids(labels_df: DataFrame) -> Centroids:
    """Compute the mean of each cluster. A null sentinel key is appended to every shape to count the records."""
    counts_df = checkpoint(
        labels_df.selectExpr(
            "cluster_id", "n", "explode(array_append(fields, NULL)) AS key"
        )
        .groupBy("cluster_id", "key")
        .agg(F.expr("sum(n) AS n"))
    )
    sum_exprs = (F.expr(f"sum(nvl2(key, pow(n, {power}), 0))") for power in (1, 2))
    totals = sorted(
        counts_df.groupBy("cluster_id").agg(F.max("n"), *sum_exprs).collect()
    )
    sizes = {cluster: size for cluster, size, _, _ in totals}
    shares_df = counts_df.selectExpr(
        "* EXCEPT (n)",
        f"{_lookup_by_cluster_id(sizes, 'bigint')} AS n_records",
        "n / n_records AS share",
    )
    squared_norms = {
        cluster: sum_squares / size**2 for cluster, size, _, sum_squares in totals
    }
    cost = sum(
        sum_counts - sum_squares / size for _, size, sum_counts, sum_squares in totals
    )
    return Centroids(shares_df, sizes, squared_norms, max(cost, 0))


def _assign_clusters(
    shapes_df: DataFrame, centres: Centroids, salting_plan: SaltingPlan
) -> DataFrame:
    """Assign each shape the ``cluster_id`` of its nearest centre and the squared ``distance`` to it.

    Among the centres that share no key with a shape, only the one with the smallest norm can be nearest.
    """
    min_norm_cluster = min(centres.squared_norms, key=centres.squared_norms.get)
    partial_distance = f"round({_lookup_by_cluster_id(centres.squared_norms, 'double')} - 2 * overlap, 9) AS excess"
    nearest_df = (
        salting_plan.join(_members(shapes_df), centres.shares)
        .select("shape", "cluster_id", "share")
        .union(shapes_df.selectExpr("shape", str(min_norm_cluster), "0D"))
        .groupBy("shape", "cluster_id")
        .agg(F.expr("sum(share) AS overlap"))
        .groupBy("shape")
        .agg(F.expr(f"min(struct({partial_distance}, cluster_id)) AS nearest"))
    )
    columns = (
        "shape",
        "fields",
        "n",
        "nearest.cluster_id",
        "size(fields) + nearest.excess AS distance",
    )
    return checkpoint(shapes_df.join(nearest_df, "shape").selectExpr(*columns))


def _seed_clusters(
    shapes_df: DataFrame, k: int, salting_plan: SaltingPlan
) -> DataFrame:
    """Sample seed shapes by weighted sampling and assign every shape to its nearest seed."""
    seeds = []
    for round_idx in range(SEEDING_ROUNDS):
        sampling_key = f"-ln((pmod(xxhash64(shape, {round_idx}), {2**52}) + 0.5D) / {2**52}) / (n * distance)"
        sampled_rows = (
            shapes_df.where("distance > 0")
            .orderBy(F.expr(sampling_key), "shape")
            .select("shape")
            .take(OVERSAMPLING * k)
        )
        if not sampled_rows:
            break
        seeds += [F.lit(row.shape) for row in sampled_rows]
        indexed_df = shapes_df.withColumn(
            "cluster_id",
            F.array_position(F.array(*seeds), F.col("shape")).cast("int") - 1,
        )
        shapes_df = _assign_clusters(
            shapes_df,
            _compute_centroids(indexed_df.where("cluster_id >= 0")),
            salting_plan,
        )
    return shapes_df


def _merge_clusters(labels_df: DataFrame, k: int) -> DataFrame:
    """Merge the seed clusters into k, using the best of several k-means++ runs on their centres' Gram matrix."""
    centres = _compute_centroids(labels_df)
    n_seed_clusters = max(centres.sizes) + 1
    shares_df = centres.shares.select("key", "cluster_id", "share")
    grouped_pairs = shares_df.join(
        shares_df.toDF("key", "other", "other_share"), "key"
    ).groupBy("cluster_id", "other")
    gram = np.zeros((n_seed_clusters, n_seed_clusters))
    for i, j, dot_product in grouped_pairs.agg(
        F.expr("round(sum(share * other_share), 9)")
    ).collect():
        gram[i, j] = dot_product
    weights = np.array(
        [centres.sizes[cluster] for cluster in range(n_seed_clusters)], float
    )
    runs = (
        _run_kmeans_pp(gram, weights, k, np.random.default_rng(seed))
        for seed in range(KMEANS_RESTARTS)
    )
    _, best_labels = min(runs)
    return labels_df.withColumn(
        "cluster_id", F.expr(_lookup_by_cluster_id(dict(enumerate(best_labels)), "int"))
    )


def _run_kmeans_pp(
    gram: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[int]]:
    """Run k-means++ once and return its cost and labels. Each centre is a row of coefficients over the points."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (
            gram.diagonal()[:, None]
            - 2 * gram @ centres.T
            + (centres @ gram * centres).sum(axis=1)
        ).clip(0)

    points = np.eye(len(gram))
    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    prev_cost = math.inf
    while (cost := weights @ squared_distances(centres).min(axis=1)) < prev_cost:
        labels = squared_distances(centres).argmin(axis=1)
        membership = np.eye(len(centres))[labels].T * weights
        centres, prev_cost = (
            membership / membership.sum(axis=1, keepdims=True).clip(1),
            cost,
        )
    return prev_cost, labels.tolist()
