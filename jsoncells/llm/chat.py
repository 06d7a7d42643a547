"""Chat formatting that is proved by a round trip through its grammar, using built-in functions only.

    conversation := turn*
    turn         := TURN_START content ROLE_END content TURN_END
    content      := any text without a control string, in which &#N; stands for a character

Each turn is rendered, parsed again and compared with its source. Where the two differ, its content
is escaped one level further, until they are identical. Most turns thus stay exactly as written, and
none can forge a turn or smuggle in a special token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.llm.expressions import let, evaluate_once, sanitize_text
from jsoncells.operators.joins import broadcast_or_salted_join
from jsoncells.operators.ranking import with_running_total
from jsoncells.workspace import stored

# Levels of escaping: none; whole control strings; every "&" and every character that can start a control string.
VERBATIM, CONTROLS, EVERYTHING = range(3)
# A conversation is cut, between turns, into parts of about this size.
PART_BYTES = 8 * 2**20

_TURN_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class ChatTemplate:
    """The marks of a turn, further special tokens that no content may hold, and the roles to train on."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(self.controls) or set(self.leads) & set("&#;0123456789"):
            raise ValueError(
                "a control string must not be empty or start with a character of an escape"
            )
        if any(
            _can_overlap(one, other) for one in self.controls for other in self.controls
        ):
            raise ValueError("control strings must not overlap")
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    @property
    def leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def escape(self, content: Column, level: int) -> Column:
        """The content with the first character of every conflict at that level written as ``&#N;``."""
        for conflict in {
            VERBATIM: (),
            CONTROLS: self.controls,
            EVERYTHING: ("&", *self.leads),
        }[level]:
            content = F.replace(
                content,
                F.lit(conflict),
                F.lit(_to_html_entity(conflict[0]) + conflict[1:]),
            )
        return content

    def unescape(self, content: Column) -> Column:
        """What the content stands for, at whichever level it was escaped."""
        for character in (*self.leads, "&"):
            content = F.replace(
                content, F.lit(_to_html_entity(character)), F.lit(character)
            )
        return content

    def parse(self, formatted: Column) -> Column:
        """The ``role, text`` of each turn, null for a broken one; all null if the text starts with no turn."""
        any_control = "|".join(map(_escape_regex, self.controls))

        def turn(body: Column, fields: Column) -> Column:
            role, text = F.get(fields, 0), F.get(fields, 1)
            return F.when(
                body
                == F.concat(role, F.lit(self.role_end), text, F.lit(self.turn_end)),
                F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        def turns(bodies: Column) -> Column:
            parsed = F.transform(
                F.slice(bodies, 2, F.size(bodies)),
                lambda body: let(
                    F.split(body, any_control), lambda fields: turn(body, fields)
                ),
            )
            return F.when(bodies[0] == "", parsed)

        return let(F.split(formatted, _escape_regex(self.turn_start)), turns)


def render_turns(
    conversations: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Render each row of ``conv_id, turn, role, text`` on its own, without a shuffle.

    Gives ``conv_id, turn``, the turn as ``head`` and ``body`` (the template's ``turn_end`` follows),
    the ``level`` of escaping that it needed, whether it is ``trained`` on, and the hash and size
    of what it was made from, ``source`` and ``n_bytes``. A null role or text counts as empty.
    """
    template = template or ChatTemplate()
    role, text = F.col("role"), F.col("text")

    def rendered(level: int) -> Column:
        head = F.concat(
            F.lit(template.turn_start),
            template.escape(role, level),
            F.lit(template.role_end),
        )
        return F.struct(
            head.alias("head"),
            template.escape(text, level).alias("body"),
            F.lit(level).alias("level"),
        )

    def if_identical(attempt: Column) -> Column:
        recovered = template.parse(
            F.concat(attempt["head"], attempt["body"], F.lit(template.turn_end))
        )
        return F.when(recovered == F.array(F.struct(role, text)), attempt)

    attempts = (
        let(rendered(level), if_identical) for level in (VERBATIM, CONTROLS, EVERYTHING)
    )
    chosen = F.coalesce(
        *attempts, F.raise_error("a turn does not survive the round trip")
    )
    return (
        conversations.select(
            "conv_id",
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text(),
            _estimate_turn_bytes(),
        )
        .select("*", evaluate_once(chosen).alias("chosen"))
        .select(
            "conv_id",
            "turn",
            "chosen.*",
            role.isin(*template.trained_roles).alias("trained"),
            F.xxhash64(role, text).alias("source"),
            "n_bytes",
        )
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The training texts: ``conv_id, part, formatted, loss_mask, n_escaped, identical, is_split``.

    A conversation is one row, part 0, unless it exceeds ``part_bytes``. Then it ``is_split`` between
    turns: a turn's part is the size of all before it, divided by ``part_bytes``. Each part is a valid
    text of its own, and in order they make up the whole. No task gathers more than one part at a time.

    The mask has one span per trained turn, over its text: ``start, end`` in code points of the part and
    ``start_byte, end_byte``, ends exclusive. ``identical`` confirms that the text parses back into its
    source turns. Turns go by ``turn``, nulls last, ties by their rendered role and text; a repeated row
    is a repeated turn, and rows without ``conv_id`` form one conversation. No rows give no rows.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    template = template or ChatTemplate()
    # Inside a struct, a null id equals itself.
    conversation = F.struct("conv_id").alias("conversation")
    sizes = conversations.groupBy(conversation).agg(
        F.sum(_estimate_turn_bytes()).alias("n_bytes")
    )
    oversized = stored(
        sizes.where(F.col("n_bytes") > part_bytes).select("conversation")
    )
    turns = render_turns(conversations, template).select(
        "*", conversation, F.lit(0).cast("long").alias("part")
    )
    if oversized.isEmpty():
        return _concat_turns(turns, template, is_split=False)
    short, long = (
        broadcast_or_salted_join(turns, oversized, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    split = _concat_turns(_assign_parts(long, part_bytes), template, is_split=True)
    return _concat_turns(short, template, is_split=False).union(split)


def audit_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Audit formatted conversations from their text and mask alone, one row per conversation.

    ``turns_sha256`` digests role, line feed, text, line feed of every parsed turn. ``loss_chars`` and
    ``loss_sha256`` cover all the text under the mask, unescaped. Parts are parsed where they lie, but
    digests cannot be merged, so the recovered text of a split conversation has to meet in one task.
    Where that is too much, rely on each part's ``identical``.
    """
    template = template or ChatTemplate()

    def under_mask(data: Column) -> Column:
        # By bytes, since finding a code point takes a walk from the start of the text for every span.
        return F.transform(
            "loss_mask",
            lambda span: template.unescape(
                F.substring(
                    data, span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
                ).cast("string")
            ),
        )

    listing = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = formatted.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "listing": F.concat_ws("", listing),
            "loss": F.concat_ws("", let(F.col("formatted").cast("binary"), under_mask)),
            "formatted_chars": F.length("formatted").cast("long"),
        }
    )
    in_order = "concat_ws('', sort_array(collect_list(struct(part, {0}))).{0}) AS {0}"
    totals = [
        *(
            F.sum(count).alias(count)
            for count in ("n_turns", "formatted_chars", "n_escaped")
        ),
        *(F.expr(in_order.format(text)) for text in ("listing", "loss")),
        F.bool_and("identical").alias("identical"),
    ]
    rejoined = parts.where("is_split").groupBy("conv_id").agg(*totals)
    return rejoined.union(parts.where("NOT is_split").select(*rejoined.columns)).select(
        "conv_id",
        "n_turns",
        F.sha2("listing", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
        "identical",
    )


def _estimate_turn_bytes() -> Column:
    sizes = (
        F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
        for column in ("role", "text")
    )
    return sum(sizes, F.lit(_TURN_OVERHEAD_BYTES)).alias("n_bytes")


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "head", "body"]


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Number the parts by a running total over sorted ranges, which spreads even copies of one turn."""
    distinct = stored(turns).withColumn("copy", F.monotonically_increasing_id())
    summed = with_running_total(
        distinct, "reached", "n_bytes", [*_turn_order(), "copy"], ["conversation"]
    )
    return summed.withColumn("part", F.expr(f"(reached - n_bytes) div {part_bytes:d}"))


def _concat_turns(
    turns: DataFrame, template: ChatTemplate, is_split: bool
) -> DataFrame:
    in_order = Window.partitionBy("conv_id", "part").orderBy(*_turn_order())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def span(size, suffix: str) -> list[Column]:
        closing = size(F.lit(template.turn_end))
        end = F.sum(size("head") + size("body") + closing).over(so_far) - closing
        return [(end - size("body")).alias(f"start{suffix}"), end.alias(f"end{suffix}")]

    placed = turns.select(
        "conv_id",
        "part",
        "level",
        F.struct(
            F.row_number().over(in_order).alias("position"),
            F.concat("head", "body", F.lit(template.turn_end)).alias("rendered"),
            F.when(
                F.col("trained"),
                F.struct(*span(F.length, ""), *span(F.octet_length, "_byte")),
            ).alias("loss"),
            "source",
        ).alias("placed"),
    )
    gathered = placed.groupBy("conv_id", "part").agg(
        F.expr("sort_array(collect_list(placed)) AS turns"),
        F.expr(f"count_if(level > {VERBATIM}) AS n_escaped"),
    )
    recovered = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return gathered.withColumn("formatted", F.concat_ws("", "turns.rendered")).select(
        "conv_id",
        "part",
        "formatted",
        F.array_compact("turns.loss").alias("loss_mask"),
        "n_escaped",
        recovered.eqNullSafe(F.col("turns.source")).alias("identical"),
        F.lit(is_split).alias("is_split"),
    )


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_regex(control: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in control)


def _can_overlap(one: str, other: str) -> bool:
    """Whether ``other`` can start inside ``one``, which would make the grammar ambiguous."""
    return any(
        one[at:].startswith(other) or other.startswith(one[at:])
        for at in range(one == other, len(one))
    )
