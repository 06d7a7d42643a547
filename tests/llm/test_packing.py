import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jsoncells.llm import packing, queries
from jsoncells.llm.encoding import Encoder, get_tokenizer_path
from jsoncells.llm.packing import Piece, arrange_sequences
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(texts, tokenizer_path=TOKENIZER):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def is_contiguous(pieces, offset_col):
    return [piece[offset_col] for piece in pieces] == np.cumsum(
        [0, *(piece.length for piece in pieces)]
    )[:-1].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        "it's",
        "'LL",
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "12",
        "é",
        "😀",
        "...",
        "<|endoftext|>",
        "<|",
        "word",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 1_200_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    texts += [
        f"{chr(codepoint)}'s 1{chr(codepoint)}\n\n{chr(codepoint)}"
        for codepoint in range(0, 0xD800, 7)
    ]
    encode = Encoder(get_tokenizer_path(name)).start()
    assert [encode(text).tolist() for text in texts] == reference_token_ids(
        texts, get_tokenizer_path(name)
    )


@given(
    st.lists(st.integers(1, 100), max_size=40),
    st.sets(st.integers(1, 32), min_size=1, max_size=3),
)
def test_each_token_is_packed_once_and_only_last_sequence_needs_padding(lengths, tiers):
    sequences = list(
        arrange_sequences(
            [Piece(length, row, 0) for row, length in enumerate(lengths)], list(tiers)
        )
    )
    packed_positions = Counter(
        (row, start + n)
        for _, pieces in sequences
        for length, row, start in pieces
        for n in range(length)
    )
    assert packed_positions == Counter(
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    )
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert (
        not any(padding[:-1])
        and min(padding, default=0) >= 0
        and {tier for tier, _ in sequences} <= tiers
    )


def test_short_documents_fill_long_sequences_before_starting_new_ones():
    sequences = arrange_sequences(
        [Piece(length, row, 0) for row, length in enumerate([13, 3, 2, 2, 20])], (4, 16)
    )
    layouts = [(tier, [piece.length for piece in pieces]) for tier, pieces in sequences]
    assert layouts == [(16, [16]), (16, [13, 3]), (4, [4]), (4, [2, 2])]


def test_edge_case_rows_round_trip_through_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_prose(n, 9 * n)) for n in range(60)),
        *[(7, "again")] * 3,
        (None, "x"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2), "ids", "start", "tier"
    )
    packed_df = packing.pack_documents(df, TOKENIZER).coalesce(1)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    reconstructed_docs = Counter(
        (
            doc_pieces[0].doc_id,
            *(
                token_id
                for p in doc_pieces
                for token_id in sequences[p.sequence_id][p.offset : p.offset + p.length]
            ),
        )
        for doc_pieces in group_rows(pieces, "row_id", "start").values()
    )
    assert reconstructed_docs == Counter(
        (row[0], *token_ids, 0)
        for row, token_ids in zip(rows, reference_token_ids(text for _, text in rows))
    )
    assert (
        len(
            {
                piece.sequence_id
                for piece in pieces
                if piece.doc_id == 7 and piece.doc_tokens == 2
            }
        )
        == 3
    )


def test_packing_is_independent_of_row_order(spark):
    rows = [(n % 20, generate_prose(n, 5 * n)) for n in range(40)]
    original_df, reversed_df = (
        spark.createDataFrame(ordered_rows, DOCUMENT_SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        packing.pack_documents(original_df, TOKENIZER).collect()
        == packing.pack_documents(reversed_df, TOKENIZER).collect()
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.with_steps(
            packing.pack_documents(documents(spark, []), TOKENIZER)
        ).count()
        == 0
    )
    assert packing.pack_into_steps(documents(spark, []), TOKENIZER).count() == 0


def test_most_steps_are_block_local_and_only_last_step_per_tier_is_partial(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 60_000)
    df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_prose(n, 1 + n % 70 * (n % 3 == 0)) for n in range(1500)),
        ],
    )
    pieces_with_steps = packing.pack_into_steps(
        df, TOKENIZER, tiers=(16, 64), ranks=4, tokens_per_rank=128
    ).collect()
    expected_pieces = packing.pack_documents(df, TOKENIZER, tiers=(16, 64)).collect()
    assert Counter(row[:-2] for row in pieces_with_steps) == Counter(
        map(tuple, expected_pieces)
    )
    assert all(
        len({(p.step, p.rank) for p in sequence}) == 1
        for sequence in group_rows(pieces_with_steps, "sequence_id", "offset").values()
    )

    sequence_ids = defaultdict(set)
    rank_costs = defaultdict(Counter)
    for piece in pieces_with_steps:
        sequence_ids[piece.tier, piece.step].add(piece.sequence_id)
        rank_costs[piece.tier, piece.step][piece.rank] += piece.length**2
    last_step_by_tier = {
        tier: max(step for step_tier, step in sequence_ids if step_tier == tier)
        for tier in (16, 64)
    }
    full_steps = [
        (tier, step) for tier, step in sequence_ids if step != last_step_by_tier[tier]
    ]
    assert all(
        len(sequence_ids[tier, step]) * tier == 4 * 128
        and len(rank_costs[tier, step]) == 4
        for tier, step in full_steps
    )
    assert sum(4 * max(rank_costs[key].values()) for key in full_steps) < 1.05 * sum(
        rank_costs[key].total() for key in full_steps
    )
    assert sum(p.length for p in pieces_with_steps if p.step >= 2**62) < 0.1 * sum(
        p.length for p in pieces_with_steps
    )


def test_query_packs_all_tokens_into_balanced_steps_with_minimal_padding(spark):
    input_rows = read_sample_rows("documents")
    pieces = queries.packed_pieces(spark, SAMPLE_DIR).collect()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for row, token_ids in zip(
        input_rows, reference_token_ids(row["text"] for row in input_rows)
    ):
        token_ids, doc_pieces = np.array([*token_ids, 0], "<u4"), pieces_by_doc.pop(
            row["doc_id"]
        )
        assert is_contiguous(doc_pieces, "start") and sum(
            piece.length for piece in doc_pieces
        ) == doc_pieces[0].doc_tokens == len(token_ids)
        assert all(
            piece.ids_crc32
            == zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            for piece in doc_pieces
        )
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    assert not pieces_by_doc and all(
        is_contiguous(sequence, "offset") for sequence in sequences
    )
    assert (
        sum(
            sequence[0].tier != sum(piece.length for piece in sequence)
            for sequence in sequences
        )
        <= 1
    )

    costs_by_step = defaultdict(Counter)
    for piece in pieces:
        if piece.tier == 1024:
            costs_by_step[piece.step][piece.rank] += piece.length**2
    full_step_costs = [
        rank_costs.values()
        for step, rank_costs in costs_by_step.items()
        if step < max(costs_by_step)
    ]
    assert full_step_costs and all(
        len(costs) == 8 and max(costs) < 1.05 * min(costs) for costs in full_step_costs
    )
