"""A ball tree over integer vectors for maximum inner product search using branch and bound.

The score of any point in a ball is at most ``<query, centre> + radius * |query|`` (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", 2012). Each query visits the child with the higher
bound first and prunes every node that cannot beat its current kth result. Queries traverse the tree
as a batch, so scoring a leaf is a single matrix multiplication.
"""

import io
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Doubles represent every integer below this exactly, so sums that stay below it are exact.
_MAX_EXACT_DOUBLE_INT = 2.0**53
# Relative margin added to the bounds, well above any floating-point rounding error.
_EPSILON = 1e-9


class BallTree(NamedTuple):
    """A complete binary tree in which node n has children 2n + 1 and 2n + 2 and covers a range of the points."""

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lowest_ids: np.ndarray


def build_ball_tree(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_SIZE
) -> BallTree:
    """Build a tree by repeatedly splitting the points at the median along the axis between two distant pivots."""
    n_leaves = 2 ** ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
    order = np.argsort(ids)
    ranges = [(0, len(ids))]
    balls = []
    for node in range(2 * n_leaves - 1):
        start, stop = ranges[node]
        node_points = points[order[start:stop]].astype(np.float64)
        centroid = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centroid, axis=1)
        radius = distances.max() + _EPSILON * (
            distances.max() + np.linalg.norm(centroid)
        )
        balls.append((centroid, radius, ids[order[start:stop]].min()))
        if node < n_leaves - 1:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            order[start:stop] = order[start:stop][
                np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")
            ]
            ranges += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
    return BallTree(
        ids[order], points[order], np.array(ranges), *map(np.array, zip(*balls))
    )


def to_bytes(tree: BallTree) -> bytes:
    """Serialize the tree to a compact NumPy archive."""
    return serialize_arrays(
        **tree._replace(points=downcast_integers(tree.points))._asdict()
    )


def from_bytes(data: bytes) -> BallTree:
    """Deserialize a tree written by ``to_bytes``."""
    return BallTree(**deserialize_arrays(data))


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast the values to the narrowest signed integer type that can hold them."""
    return values.astype(
        np.min_scalar_type(
            min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
        )
    )


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to a single value that can be stored in a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> dict[str, np.ndarray]:
    """Deserialize named arrays written by ``serialize_arrays``."""
    return dict(np.load(io.BytesIO(data)))


class TopKSearch:
    """Top-k search for a batch of queries, ranked by score with ties broken by the smaller id.

    Each query starts with a lower bound (``floors``, ``floor_ids``), its kth result from earlier searches,
    and only points that rank above it are returned. A query never matches the point with its own id.
    """

    def __init__(
        self,
        own_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray,
        floor_ids: np.ndarray,
    ):
        self.own_ids = own_ids
        self.queries = queries
        self.k = k
        self.scores = np.repeat(floors[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self._floors = (floors[:, None], floor_ids[:, None])
        self.n_scored = 0

    def run(self, tree: BallTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, point id and score of each match. Shorter vectors are treated as zero-padded."""
        n_dims = min(self.queries.shape[1], tree.points.shape[1])
        self._tree = tree._replace(
            points=tree.points[:, :n_dims], centres=tree.centres[:, :n_dims]
        )
        self._doubles = self.queries[:, :n_dims].astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)
        all_queries = np.arange(len(self.queries))
        self._visit(0, all_queries, self._bounds(0, all_queries))
        query_idx, rank_idx = np.nonzero(
            _ranks_higher(self.scores, self.ids, *self._floors)
        )
        return (
            self.own_ids[query_idx],
            self.ids[query_idx, rank_idx],
            self.scores[query_idx, rank_idx],
        )

    def _bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        bounds = (
            self._doubles[queries] @ self._tree.centres[node]
            + self._tree.radii[node] * self._norms[queries]
        )
        return np.floor(bounds)

    def _visit(self, node: int, queries: np.ndarray, bounds: np.ndarray) -> None:
        can_improve = _ranks_higher(
            bounds,
            self._tree.lowest_ids[node],
            self.scores[queries, -1],
            self.ids[queries, -1],
        )
        queries = queries[can_improve | (np.abs(bounds) >= _MAX_EXACT_DOUBLE_INT)]
        left, right = 2 * node + 1, 2 * node + 2
        if not len(queries):
            return
        if left >= len(self._tree.radii):
            self._score_leaf(slice(*self._tree.ranges[node]), queries)
            return
        left_bounds = self._bounds(left, queries)
        right_bounds = self._bounds(right, queries)
        left_first = left_bounds >= right_bounds
        self._visit(left, queries[left_first], left_bounds[left_first])
        self._visit(right, queries, right_bounds)
        self._visit(left, queries[~left_first], left_bounds[~left_first])

    def _score_leaf(self, leaf: slice, queries: np.ndarray) -> None:
        ids = self._tree.ids[leaf]
        scores = self._products(queries, self._tree.points[leaf])
        self.n_scored += scores.size
        is_better = _ranks_higher(
            scores, ids, self.scores[queries, -1:], self.ids[queries, -1:]
        )
        is_better &= ids != self.own_ids[queries, None]
        improved = is_better.any(axis=1)
        queries = queries[improved]
        is_better = is_better[improved]
        scores = np.hstack(
            [self.scores[queries], np.where(is_better, scores[improved], NO_SCORE)]
        )
        ids = np.hstack([self.ids[queries], np.where(is_better, ids, NO_ID)])
        top_k_idx = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_k_idx, axis=1)

    def _products(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        float_points = points.astype(np.float64)
        if (
            2 * self._norms[queries].max() * np.linalg.norm(float_points, axis=1).max()
            < _MAX_EXACT_DOUBLE_INT
        ):
            return (self._doubles[queries] @ float_points.T).astype(np.int64)
        products = self.queries[queries, : points.shape[1]].astype(
            object
        ) @ points.T.astype(object)
        return np.clip(products, NO_SCORE + 1, NO_ID).astype(np.int64)


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
