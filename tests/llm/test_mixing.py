import random
from collections import Counter, defaultdict

import pytest

from jsoncells.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, budget=1.0, max_epochs=3):
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capped_sources = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_sources
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped_sources
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        sources_over_cap = {
            source for source in sizes if targets[source] > max_epochs * sizes[source]
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


def make_cyclic_weights(sources):
    return {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))
    }


def test_thresholds_match_full_sort_and_copies_are_monotonic_in_budget(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["", "Z", "a", "a", "é", "😀", "￿", None]
    rows = [(i, "w " * rng.randrange(60), rng.choice(sources)) for i in range(900)]
    rows += [(1000 + i, text, "tiny") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "wordless")
    ]
    docs_df = spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA)
    sizes_df = mixing.measure_documents(docs_df)
    mixed_rows = mixing.with_copy_counts(
        sizes_df,
        mixing.plan_mix(
            sizes_df, mixing.assign_cyclic_weights(docs_df), [0.1, 0.5, 1.0]
        ),
    ).collect()

    source_by_id = {row[0]: row[2] for row in rows}
    source_sizes = Counter()
    groups = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in sorted(mixed_rows, key=lambda row: row.draw):
        groups[row.budget, source_by_id[row.doc_id]].append(row)
    assert len(mixed_rows) == 3 * len(rows)
    for (budget, source), group_rows in groups.items():
        target = compute_expected_targets(
            source_sizes, make_cyclic_weights(source_sizes), budget
        )[source]
        cumulative_sizes = [0]
        for row in group_rows * 3:
            cumulative_sizes.append(cumulative_sizes[-1] + row.size)
        error = abs(sum(row.size * row.copies for row in group_rows) - target)
        assert error == pytest.approx(
            min(abs(size - target) for size in cumulative_sizes), abs=1e-6
        )
        assert all(
            row.target == pytest.approx(target) and row.copies <= 3
            for row in group_rows
        )
    copies = {(row.budget, row.doc_id): row.copies for row in mixed_rows}
    assert all(
        copies[0.1, doc_id] <= copies[0.5, doc_id] <= copies[1.0, doc_id]
        for doc_id in source_by_id
    )


def test_mix_repeats_and_drops_whole_rows(spark):
    rows = [
        (None, "a b", None),
        (1, "c d", "rare"),
        (1, "c d", "rare"),
        (2, "x " * 94, "unweighed"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA),
        "draw",
        "copies",
        "source_key",
        "budget",
    )
    mixed_df = mixing.mix(
        docs_df,
        spark.createDataFrame(
            [(None, 1.0), ("rare", 2.0), ("absent", 5.0)], WEIGHT_SCHEMA
        ),
    )
    assert sorted(map(repr, mixed_df.collect())) == sorted(
        map(repr, docs_df.collect()[:3] * 3)
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = spark.createDataFrame([], SOURCED_DOCUMENT_SCHEMA)
    assert mixing.mix(empty_df, mixing.assign_cyclic_weights(empty_df)).count() == 0


def test_query_approximates_targets_and_is_deterministic(spark):
    source_and_size_by_id = {
        row["doc_id"]: (row["source"], len(split_words(row["text"])))
        for row in read_sample_rows("documents")
    }
    rows = sorted(queries.source_mix(spark, SAMPLE_DIR).collect())
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[source_and_size_by_id[row.doc_id][0]] += source_and_size_by_id[
            row.doc_id
        ][1]
        sampled_sizes[source_and_size_by_id[row.doc_id][0]] += row.taken
    targets = compute_expected_targets(source_sizes, make_cyclic_weights(source_sizes))
    expected = [
        (doc_id, size, source_sizes[source], pytest.approx(targets[source]))
        for doc_id, (source, size) in source_and_size_by_id.items()
    ]
    assert [row[:4] for row in rows] == sorted(expected)
    for source, target in targets.items():
        assert 2 * abs(sampled_sizes[source] - target) <= max(
            size
            for doc_source, size in source_and_size_by_id.values()
            if doc_source == source
        )
    assert rows == sorted(queries.source_mix(spark, SAMPLE_DIR).collect())


def test_empty_texts_are_not_repeated_beyond_max_epochs(spark):
    rows = [(i, "two words" if i == 0 else "", "a") for i in range(200)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed_df = mixing.mix(
        docs_df, mixing.assign_cyclic_weights(docs_df), budget=5.0, max_epochs=3
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted([*range(200)] * 3)
