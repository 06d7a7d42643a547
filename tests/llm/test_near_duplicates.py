import random

import numpy as np
import pyarrow as pa
import pytest

from jsoncells.llm import hyperminhash, near_duplicates
from jsoncells.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_prose,
    get_shingles,
    with_conflicting_columns,
)


def edited(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_overlapping_sets(rng, n_common, n_exclusive):
    common, left_only, right_only = (
        rng.integers(0, 2**64, n, np.uint64)
        for n in (n_common, n_exclusive, n_exclusive)
    )
    return [
        np.sort(np.append(common, left_only)),
        np.sort(np.append(common, right_only)),
    ]


def assert_matches_brute_force(spark, texts, threshold_percent):
    rows = sorted(
        cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(threshold_percent)
        ).collect()
    )
    roots = brute_force_components(texts, threshold_percent)
    assert rows == [
        (n, len(get_shingles(text)), roots[n], roots[n] == n)
        for n, text in enumerate(texts)
    ]
    return roots


def test_shingle_hashing_preserves_intersection_sizes():
    rng = random.Random(0)
    fragments = ["a", "A", "b", "É", "é", " ", " ", "\n", "\x0b", "\x1c", " "]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)),
    ]
    hash_sets = [
        set(hashes.tolist())
        for hashes in hyperminhash.compute_shingle_sets(pa.array(texts), 5)
    ]
    shingle_sets = [get_shingles(text) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize(
    "n_common, n_own", [(0, 3000), (6, 2), (300, 100), (17_000, 1500)]
)
def test_jaccard_estimates_are_unbiased(n_common, n_own):
    rng = np.random.default_rng(0)
    set_size = n_common + n_own
    sketch_pairs = (
        hyperminhash.sketch(make_overlapping_sets(rng, n_common, n_own))
        for _ in range(100)
    )
    estimates = [
        hyperminhash.estimate_jaccard(
            pair[0], set_size, pair[1:], np.array([set_size])
        )[0]
        for pair in sketch_pairs
    ]
    assert np.mean(estimates) == pytest.approx(n_common / (set_size + n_own), abs=0.012)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    registers = hyperminhash.sketch(
        list(
            np.sort(np.random.default_rng(0).integers(0, 2**64, (300, 2000), np.uint64))
        )
    )
    collisions = (registers[:150, None] == registers[None, 150:]) & (
        registers[150:] < hyperminhash.DENSIFIED_FLAG
    )
    assert collisions.sum(axis=2).mean() == pytest.approx(
        hyperminhash.expected_collisions(2000, np.array([2000]))[0], 0.08
    )


@pytest.mark.parametrize("n_common, n_own", [(8, 1), (80, 10), (1600, 200)])
def test_pairs_at_threshold_share_an_lsh_band(n_common, n_own):
    rng = np.random.default_rng(0)
    band_width = hyperminhash.choose_band_width(0.8, 1e-5)
    registers = hyperminhash.sketch(
        [
            hashes
            for _ in range(2000)
            for hashes in make_overlapping_sets(rng, n_common, n_own)
        ]
    )
    matches = (registers[::2] == registers[1::2])[
        :, : hyperminhash.N_BUCKETS // band_width * band_width
    ]
    assert matches.reshape(2000, -1, band_width).all(axis=2).any(axis=1).all()


def test_clustering_handles_duplicates_transitive_chains_and_threshold_boundary(spark):
    rng = random.Random(0)
    words = generate_prose(0, 400).split()
    chain_texts = [" ".join(words[start : start + 104]) for start in range(0, 200, 6)]
    boundary_texts = [" ".join(words[300 : 300 + n]) for n in (24, 21)]
    boundary_texts += [
        generate_prose(5, 104),
        generate_prose(5, 104).rsplit(" ", 16)[0],
    ]
    similar_texts = [
        edited(generate_prose(n % 12 + 10, 150), rng, rng.randrange(4))
        for n in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        *chain_texts,
        *boundary_texts,
        *similar_texts,
        *[generate_prose(1, 30_000)] * 2,
    ]
    roots = assert_matches_brute_force(spark, rng.sample(texts, len(texts)), 85)
    assert 20 < len(set(roots)) < len(texts) - 60


def test_clustering_preserves_connectivity_with_skewed_hub(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "MIN_BLOCK_BYTES", 20_000)
    rng = random.Random(1)
    base_text = generate_prose(0, 120)
    distant_variants = [edited(base_text, rng, rng.randrange(3, 6)) for _ in range(60)]
    texts = [
        *[base_text] * 40,
        *(edited(base_text, rng, rng.randrange(1, 3)) for _ in range(100)),
        *distant_variants,
    ]
    texts += [edited(text, rng, 1) for text in distant_variants[:30]] + [
        generate_prose(n, 50) for n in range(1, 60)
    ]
    roots = assert_matches_brute_force(spark, rng.sample(texts, len(texts)), 85)
    assert len(set(roots)) > 100


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_prose(0, 100)
    rows = [
        (1, text),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
        (1, text),
        (2, text + " more"),
        (3, text),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2),
        "text_hash",
        "root",
        "hub",
    )
    assert sorted(map(repr, drop_near_duplicates(df).collect())) == sorted(
        map(repr, df.collect()[:5])
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
