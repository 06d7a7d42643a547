import random
import re
from collections import Counter

import pytest

from jsoncells.llm import quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

CLEAN_TEXT = generate_prose(0, 120)
# Deliberately corrupted synthetic texts, keyed by the quality rule each must fail.
LOW_QUALITY_TEXTS = {
    "few_words": generate_prose(1, 49),
    "repeated_words": " ".join([generate_prose(2, 20)] * 4),
    "symbols": CLEAN_TEXT.replace(" ", "$$ "),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "mostly_repeated_lines": CLEAN_TEXT + "\nHome." * 9,
    "words_without_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é😀", "#", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_prose(3, 150_000),
        "go " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    rows_by_id = index_by_id(quality.ledger(documents(spark, texts)))
    assert [tuple(rows_by_id[doc_id][1:6]) for doc_id in range(len(texts))] == [
        reference_metrics(text) for text in texts
    ]


def test_rules_set_failure_bits_and_policies_apply_to_persisted_ledger(spark, tmp_path):
    unpunctuated_text = CLEAN_TEXT.replace(".", "")
    ledger_df = quality.write_ledger(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), unpunctuated_text, CLEAN_TEXT]),
        str(tmp_path / "ledger"),
    )
    policies = (quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY)
    rows = (
        ledger_df.orderBy("doc_id")
        .select("failed", *(policy.keeps() for policy in policies))
        .collect()
    )
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.RULES}
    assert all(
        row.failed & rule_masks[name] for name, row in zip(LOW_QUALITY_TEXTS, rows)
    )
    verdicts = [tuple(row[1:]) for row in rows]
    assert verdicts == [(False,) * 3] * 2 + [(True, False, False)] * 5 + [
        (True, True, False),
        (True,) * 3,
    ]


def test_policy_returns_null_when_verdict_depends_on_unevaluated_rule(spark):
    partial_ledger_df = quality.ledger(
        documents(spark, [CLEAN_TEXT, "short"]), quality.BASE_POLICY.rules
    )
    assert [
        row[0]
        for row in partial_ledger_df.orderBy("doc_id")
        .select(quality.STANDARD_POLICY.keeps())
        .collect()
    ] == [None, False]


def test_ablations_match_reevaluating_policy_without_each_rule(spark):
    ledger_df = quality.ledger(
        documents(
            spark,
            [*LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS, CLEAN_TEXT, CLEAN_TEXT],
        )
    )
    ledger_rows = ledger_df.collect()
    report = index_by_id(
        quality.compute_rule_ablations(ledger_df, [quality.STANDARD_POLICY]), "rule"
    )
    for rule in quality.STANDARD_POLICY.rules:
        ablated_mask = quality.STANDARD_POLICY.mask & ~(1 << rule.bit)
        regained_rows = [
            row
            for row in ledger_rows
            if not row.failed & ablated_mask
            and row.failed & quality.STANDARD_POLICY.mask
        ]
        n_failed = sum(row.failed >> rule.bit & 1 for row in ledger_rows)
        assert report[rule.name][2:6] == (
            2,
            n_failed,
            len(regained_rows),
            sum(row.n_words for row in regained_rows),
        )


def test_ablations_do_not_treat_unevaluated_rules_as_passed(spark):
    partial_ledger_df = quality.ledger(
        documents(spark, [CLEAN_TEXT, LOW_QUALITY_TEXTS["few_words"]]),
        quality.BASE_POLICY.rules,
    )
    report_df = quality.compute_rule_ablations(
        partial_ledger_df, [quality.QualityPolicy(9, quality.RULES[:3])]
    )
    assert {
        row.rule: (row.n_kept, row.n_undecided, row.n_failed, row.n_regained)
        for row in report_df.collect()
    } == {
        "few_words": (0, 1, 1, 0),
        "repeated_words": (0, 1, 0, 0),
        "symbols": (0, 1, 0, 1),
    }


def test_filter_leaves_rows_unmodified_and_computes_metrics_once_without_udfs_or_shuffle(
    spark,
):
    df = spark.createDataFrame(
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            (2, None),
            (3, LOW_QUALITY_TEXTS["symbols"]),
        ],
        DOCUMENT_SCHEMA,
    )
    df = with_conflicting_columns(df, "failed", "n_words", "measured")
    filtered_df = quality.filter_by_policy(df)
    assert filtered_df.collect() == df.collect()[:3]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))
    assert get_physical_plan(filtered_df).count("hash(") == 1


def test_empty_input_returns_empty_results(spark):
    empty_df = documents(spark, [])
    assert (
        quality.filter_by_policy(empty_df).count()
        == quality.compute_rule_ablations(quality.ledger(empty_df)).count()
        == 0
    )


def test_ledger_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.ledger(
            documents(spark, []),
            [quality.QualityRule(1, "a", "true"), quality.QualityRule(1, "b", "true")],
        )
