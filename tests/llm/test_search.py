import math

import numpy as np
import pytest

from jsoncells.llm import ball_tree, search
from jsoncells.workspace import stored
from tests.llm.support import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def run_search(spark, rows, k=5):
    vectors_df = search.quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDING_SCHEMA), "vector", "shard"
        )
    )
    return sorted(
        map(
            tuple,
            search.top_inner_products(
                vectors_df, vectors_df.where("vec_id % 10 = 0"), k
            ).collect(),
        )
    )


def run_tree_search(points, query_ids, k, floor=ball_tree.NO_SCORE):
    tree = ball_tree.from_bytes(
        ball_tree.to_bytes(
            ball_tree.build_ball_tree(np.arange(len(points)), points, leaf_rows=8)
        )
    )
    lower_bounds = np.full(len(query_ids), floor), np.full(
        len(query_ids), ball_tree.NO_ID
    )
    searcher = ball_tree.TopKSearch(
        np.array(query_ids), points[query_ids], k, *lower_bounds
    )
    return (
        sorted(zip(*(column.tolist() for column in searcher.run(tree)))),
        searcher.n_scored,
    )


@pytest.mark.parametrize(
    "n, width, largest",
    [(1, 3, 9), (2, 1, 9), (9, 2, 1), (300, 4, 2), (200, 16, 2**28)],
)
def test_tree_search_matches_brute_force(n, width, largest):
    points = np.random.default_rng(n).integers(-largest, largest + 1, (n, width))
    query_ids = list(range(0, n, 7))
    expected = brute_force_top_k(dict(enumerate(points.tolist())), query_ids, 5)
    assert run_tree_search(points, query_ids, 5)[0] == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_tree_search_prunes_on_bounds_ties_and_shared_score_threshold():
    points = np.random.default_rng(0).integers(-200, 200, (4000, 3))
    assert run_tree_search(points, [0, 1, 2], 5)[1] < 0.15 * 3 * 4000
    assert run_tree_search(np.ones((4000, 3), np.int64), [0], 5)[1] < 40
    assert run_tree_search(points, [0, 1, 2], 5, floor=10**6) == ([], 0)


def test_search_handles_duplicate_vectors_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VALUES", 1000)
    monkeypatch.setattr(search, "BLOCK_VALUES", 500)
    embeddings = np.random.default_rng(1).normal(0, 0.02, (600, 6))
    embeddings[::3] = 0.05
    vectors = {
        n - 50: [math.floor(256 * x) for x in row] for n, row in enumerate(embeddings)
    }
    expected = brute_force_top_k(vectors, range(-50, 550, 10), 5)
    assert run_search(spark, list(zip(vectors, embeddings.tolist()))) == expected


def test_shard_size_scales_with_input_up_to_limit(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(search, "SHARD_VALUES", 100)
    monkeypatch.setattr(
        search,
        "stored",
        lambda df: materialized_dfs.append(stored(df)) or materialized_dfs[-1],
    )
    embeddings = np.random.default_rng(2).normal(0, 300, (800, 4))
    vectors = {
        n: [math.floor(256 * x) for x in row] for n, row in enumerate(embeddings)
    }
    assert run_search(spark, list(enumerate(embeddings.tolist()))) == brute_force_top_k(
        vectors, range(0, 800, 10), 5
    )
    assert [df.count() for df in materialized_dfs if "tree" in df.columns] == [20]


def test_search_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (10, None),
        (20, [None, 1.0]),
        (30, [math.nan]),
        (40, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [1.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (3, [0.0, 1.0, 9.0]),
    ]
    assert run_search(spark, invalid_rows + valid_rows) == [
        (0, 1, 1, 65536),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert run_search(spark, rows) == []
