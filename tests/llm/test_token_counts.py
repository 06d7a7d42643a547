import random
from pathlib import Path

import pytest
import sentencepiece
from tokenizers.models import Unigram

from jsoncells.llm import queries
from jsoncells.llm.encoding import get_tokenizer_path
from jsoncells.llm.token_counts import (
    TokenCounter,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

MODEL = get_tokenizer_path("piece_bpe_32k.model")


def reference_token_counts(vocabulary, texts):
    """Return the token count of each text using the ``tokenizers`` library's Unigram model."""
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256)
    ] * vocabulary.byte_fallback
    model = Unigram(
        [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    return [
        len(model.tokenize(vocabulary.normalize(text or "").replace(" ", "▁")))
        for text in texts
    ]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(12))
def test_ties_and_unknown_tokens_match_reference_tokenizer(seed, byte_fallback):
    rng = random.Random(seed)
    suffix_chars = "abc▁" if seed % 3 == 0 else "abc"
    pieces = ["▁", "▁▁", "a", "b", "cé"]
    pieces += [
        rng.choice("▁abc") + "".join(rng.choices(suffix_chars, k=n % 4))
        for n in range(30)
    ]
    vocabulary = Vocabulary(
        {piece: -float(len(piece) + rng.randrange(2)) for piece in pieces},
        byte_fallback,
    )
    texts = [
        "".join(rng.choices("aaabbbcc  é😀", k=rng.randrange(40))) for _ in range(400)
    ]
    assert TokenCounter(vocabulary).count(texts)[0].tolist() == reference_token_counts(
        vocabulary, texts
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"abc": -3.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -2.0}
    assert [
        column.tolist() for column in TokenCounter(Vocabulary(scores)).count(["abcd"])
    ] == [[3], [-4.0]]


def test_token_counts_match_sentencepiece_in_unigram_mode():
    # Appending these bytes to the serialized model sets its type to unigram.
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(MODEL).read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = [generate_prose(seed, 30) for seed in range(100)]
    assert TokenCounter(read_vocabulary(MODEL)).count(texts)[0].tolist() == [
        len(token_ids) for token_ids in model.encode(texts)
    ]


def test_query_matches_reference_tokenizer(spark):
    input_rows = read_sample_rows("documents")
    expected = reference_token_counts(
        read_vocabulary(MODEL), [row["text"] for row in input_rows]
    )
    actual = {
        row.doc_id: row.n_tokens
        for row in queries.document_token_counts(spark, SAMPLE_DIR).collect()
    }
    assert actual == {
        row["doc_id"]: n_tokens for row, n_tokens in zip(input_rows, expected)
    }


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = read_vocabulary(MODEL)
    rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, "a ▁ b   c ", generate_prose(0, 40_000)]
        for doc_id in (None, 1, 1)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2), "n_tokens"
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_counts(vocabulary, [text for _, text in rows]),
    )
    assert [row[:2] for row in count_tokens(df, vocabulary).collect()] == list(expected)
    assert count_tokens(documents(spark, [None, ""]), vocabulary).collect() == [
        (0, 0, 0.0),
        (1, 0, 0.0),
    ]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
