import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jsoncells.llm import chat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    get_physical_plan,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = chat.ChatTemplate()
BRACKET_TEMPLATE = chat.ChatTemplate(
    "[TURN]", "[SAYS]", "</s>", reserved=("[INST]", "[/INST]")
)
# All chat turns in this file are synthetic.


def parse_with_regex(formatted, template):
    """Parse a conversation with a regex reference implementation of the template grammar."""
    content_pattern = f"((?:(?!{'|'.join(map(re.escape, template.controls))}).)*+)"
    turn_pattern = content_pattern.join(
        map(re.escape, (template.turn_start, template.role_end, template.turn_end))
    )
    assert re.fullmatch(f"(?:{turn_pattern})*", formatted, re.DOTALL)
    return [
        tuple(unescape_content(group, template) for group in groups)
        for groups in re.findall(turn_pattern, formatted, re.DOTALL)
    ]


def unescape_content(content, template):
    code_points = "|".join(str(ord(character)) for character in ("&", *template.leads))
    return re.sub(f"&#({code_points});", lambda match: chr(int(match[1])), content)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [TEMPLATE, BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "|im_end|>",
        "[",
        "&",
        "&#60;",
        "&#38;",
        "#91;",
        "\n",
        "é😀",
        "ok",
        "\\",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        f"user{template.role_end}",
    ]
    rows = [(i % 60, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA), template
    )
    outputs = index_by_id(formatted_df, "conv_id")
    audits = index_by_id(
        chat.audit_formatted_conversations(formatted_df, template), "conv_id"
    )
    assert len(outputs) == 60
    for conv_id, output in outputs.items():
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert (
            output.identical and parse_with_regex(output.formatted, template) == turns
        )
        assert [
            unescape_content(output.formatted[span.start : span.end], template)
            for span in output.loss_mask
        ] == assistant_texts
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(assistant_texts)
        assert audits[conv_id][1:6] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
            len(output.formatted),
        )


def test_content_is_minimally_escaped(spark):
    texts = ["if a < b && c[0]", "a < b </s>", "&#60; <"]
    turns_df = spark.createDataFrame(
        [(0, i, "user", text) for i, text in enumerate(texts)], TURN_SCHEMA
    )
    rendered = [
        (row.level, row.body)
        for row in chat.render_turns(turns_df).orderBy("turn").collect()
    ]
    assert rendered == [
        (0, "if a < b && c[0]"),
        (1, "a < b &#60;/s>"),
        (2, "&#38;#60; &#60;"),
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "head", "level", "chosen", "formatted"
    )
    formatted_df = chat.format_conversations(turns_df)
    outputs = {
        row.conv_id: [text for _, text in parse_with_regex(row.formatted, TEMPLATE)]
        for row in formatted_df.collect()
    }
    assert outputs == {1: ["a", "a", "b", "last"], None: [""]}
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(chat.audit_formatted_conversations(formatted_df)),
    )


def test_handles_conversation_with_many_turns(spark):
    turns_df = spark.range(30_000).selectExpr(
        "0L AS conv_id", "id AS turn", "'assistant' AS role", "'é [INST]' AS text"
    )
    audit = chat.audit_formatted_conversations(
        chat.format_conversations(turns_df)
    ).first()
    assert (audit.n_turns, audit.loss_sha256, audit.identical) == (
        30_000,
        digest("é [INST]" * 30_000),
        True,
    )


def test_splits_long_conversations_losslessly_into_bounded_parts(spark, as_if_large):
    rows = [
        (1, i // 2, ("user", "assistant")[i % 2], f"é {i} </s>") for i in range(900)
    ]
    rows += [(None, None, "assistant", "again")] * 600 + [
        (1, None, None, None),
        (2, 0, "user", "x" * 9000),
    ]
    rows += [(10 + i % 20, i, "assistant", "short") for i in range(60)]
    turns_df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), TURN_SCHEMA
    )
    turns_df = with_conflicting_columns(
        turns_df, "part", "conversation", "n_bytes", "copy", "is_split"
    )
    unsplit_df = chat.format_conversations(turns_df)
    split_df = chat.format_conversations(turns_df, part_bytes=4000)
    parts = sorted(
        split_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.part,
    )
    for conv_id, expected in index_by_id(unsplit_df, "conv_id").items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert "".join(row.formatted for row in conv_parts) == expected.formatted
        assert all(
            row.identical and row.is_split == (conv_id in (None, 1, 2))
            for row in conv_parts
        )
        if conv_id in (None, 1):
            assert (
                max(len(row.formatted) for row in conv_parts) < 4000
                and len({row.task for row in conv_parts}) > 4
            )
    assert index_by_id(
        chat.audit_formatted_conversations(split_df), "conv_id"
    ) == index_by_id(chat.audit_formatted_conversations(unsplit_df), "conv_id")
    assert not re.search(
        "Python|Arrow", get_physical_plan(chat.audit_formatted_conversations(split_df))
    )


def test_parser_rejects_malformed_input(spark):
    valid_turn = "<|im_start|>user<|im_sep|>hi<|im_end|>"
    texts = [
        valid_turn,
        "",
        "x" + valid_turn,
        valid_turn + "x",
        valid_turn.replace("hi", "</s>"),
        valid_turn.removesuffix("<|im_end|>"),
    ]
    results = (
        spark.range(1).select(*(TEMPLATE.parse(F.lit(text)) for text in texts)).first()
    )
    assert list(results) == [[("user", "hi")], [], None, [None], [None], [None]]


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.audit_formatted_conversations(
            chat.format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "marks",
    [("", "b", "c"), ("#a", "b", "c"), ("<a<", "b", "c"), ("ab", "bc", "d"), "aab"],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(*marks, reserved=())
