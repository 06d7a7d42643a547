import numpy as np
import pytest

from jsoncells.llm import language, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    index_by_id,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic languages distinguished by their alphabets; the first two share a script.
ALPHABETS = {
    "aa": "aeiklmnst",
    "bb": "aoubdgrzñ",
    "ru": "авгдеклмн",
    "zh": "山水火木金土日月",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    return language.train(
        spark.createDataFrame(
            [*rows, (None, "unlabelled"), ("xx", None), ("yy", "123")], LABELLED_SCHEMA
        )
    )


def reference_viterbi_score(scores, penalty):
    best_scores = np.zeros(len(scores), np.int64)
    for word_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    return best_scores.max()


@pytest.mark.parametrize("n_words", [1, 2, 7, 60, 1025, 3000])
@pytest.mark.parametrize("penalty", [0, 3, 25, 10**6])
def test_path_score_matches_reference_viterbi(n_words, penalty):
    scores = np.random.default_rng(n_words).integers(-9, 10, (3, n_words))
    spans = language.viterbi_spans(scores, penalty)
    assert [start for _, start, _ in spans] == [
        0,
        *(end for _, _, end in spans[:-1]),
    ] and spans[-1][2] == n_words
    path_score = sum(
        scores[label, start:end].sum() for label, start, end in spans
    ) - penalty * (len(spans) - 1)
    assert path_score == reference_viterbi_score(scores, penalty)


def test_labels_each_span_of_mixed_language_text(spark, model):
    segments = [
        (lang, generate_prose(9, n_words, ALPHABETS[lang])[:-1])
        for lang, n_words in [("aa", 30), ("bb", 80), ("ru", 1), ("zh", 10)]
    ]
    text = " 😀 ".join(segment for _, segment in segments)
    row = (
        language.identify_languages(documents(spark, ["before", text]), model)
        .where("doc_id = 1")
        .first()
    )
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.8


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs_df = documents(
        spark,
        [
            f"{generate_prose(7, 20, ALPHABETS['aa'])} bugdo {generate_prose(8, 20, ALPHABETS['aa'])}".upper()
        ],
    )
    assert [
        span.lang for span in language.identify_languages(docs_df, model).first().spans
    ] == ["aa"]
    assert [
        span.lang
        for span in language.identify_languages(docs_df, model, 1.0).first().spans
    ] == ["aa", "bb", "aa"]


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "αβγ δεζ",
        generate_prose(1, 100_000, ALPHABETS["bb"]),
    ]
    rows = index_by_id(
        language.identify_languages(
            with_conflicting_columns(documents(spark, texts), "lang", "lang_pred"),
            model,
        )
    )
    assert model.languages == list(ALPHABETS)
    for doc_id, text in enumerate(texts):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            (rows[doc_id].lang_pred in ALPHABETS)
            if has_letter
            else rows[doc_id][1:] == ("und", 0.0, [])
        )
        assert 0 <= rows[doc_id].score <= 1
    assert rows[len(texts) - 2].score == 0 and rows[len(texts) - 1][1:3] == ("bb", 1.0)


def test_handles_empty_input_and_duplicate_rows(spark, model):
    assert language.identify_languages(documents(spark, []), model).count() == 0
    empty_model = language.train(spark.createDataFrame([], LABELLED_SCHEMA))
    docs_df = spark.createDataFrame(
        [(None, "word"), (1, "word"), (1, "word")], DOCUMENT_SCHEMA
    )
    assert [
        row[:2] for row in language.identify_languages(docs_df, empty_model).collect()
    ] == [(None, "und"), (1, "und"), (1, "und")]


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.document_languages(spark, SAMPLE_DIR).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and 0.25 < len(is_correct) / len(rows) < 0.4
        and np.mean(is_correct) > 0.97
    )
