"""Quality rules kept in a ledger of failure bits, using built-in functions only.

The texts are read once: every rule is evaluated, and its outcome is stored as one bit beside the
measurements. A policy is a mask over those bits, so changing the policy, comparing two of them or
asking what a single rule costs never touches the texts again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    evaluate_once,
    sanitize_text,
    split_words,
    wrap_original_row,
)

WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition on the measurements. Its bit, from 0 to 62, must keep its meaning for good."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "few_words", "n_words < 50"),
    QualityRule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule(4, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(5, "words_without_letters", "100 * n_letterless_words > 30 * n_words"),
    QualityRule(6, "mostly_capitals", "100 * n_capitals > 50 * word_chars"),
    QualityRule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(8, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    QualityRule(9, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept."""

    version: int
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return _build_bitmask(self.rules)

    def keeps(self) -> Column:
        """The verdict on a ledger row; null if it hangs on a rule that the row was never put to."""
        return F.when(F.col("failed").bitwiseAND(self.mask) != 0, False).when(
            F.col("evaluated").bitwiseAND(self.mask) == self.mask, True
        )


BASE_POLICY = QualityPolicy(1, RULES[:2])
STANDARD_POLICY = QualityPolicy(2, RULES[:7])
STRICT_POLICY = QualityPolicy(3, RULES)


def ledger(documents: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """For each row of ``doc_id, text``: its id, its measurements, and the masks ``evaluated`` and ``failed``.

    A null text measures like an empty one, all zero. Rows are judged one by one, so null and repeated
    ids pass through. Nothing is shuffled.
    """
    return _evaluate_rules(documents.select("doc_id", sanitize_text()), rules)


def write_ledger(
    documents: DataFrame, path: str, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Store the ``ledger`` as a new table, and read it back."""
    rows = ledger(documents, rules)
    rows.write.parquet(path)
    return documents.sparkSession.read.schema(rows.schema).parquet(path)


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """The rows that the policy keeps, unchanged. They are judged in place, which saves a join with the ledger."""
    return (
        _evaluate_rules(wrap_original_row(documents, sanitize_text()), policy.rules)
        .where(policy.keeps())
        .select("original.*")
    )


def compute_rule_ablations(
    entries: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """What each rule of each policy costs, from a ledger; no rows for an empty one.

    ``n_kept`` documents pass the policy and ``n_failed`` fail the rule. Dropping the rule would regain
    ``n_regained`` documents with ``words_regained``. ``always_with`` has the bits of the policy that
    every document failing the rule fails too, which gives redundant rules away. ``n_undecided`` documents
    fail no rule of the policy but were not put to all of them. A rule that was not evaluated is never
    taken as passed, neither for keeping a document nor for regaining it.
    """
    outcomes = entries.groupBy("failed", F.expr("failed | ~evaluated AS unpassed")).agg(
        F.expr("count(*) AS n"), F.expr("sum(n_words) AS words")
    )
    trials = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        outcomes.select("*", F.inline(F.array(*trials)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(unpassed & mask = 0, n, 0)) AS n_kept"),
            F.expr("sum(if(failed & bit != 0, n, 0)) AS n_failed"),
            F.expr("sum(if(unpassed & mask = bit, n, 0)) AS n_regained"),
            F.expr("sum(if(unpassed & mask = bit, words, 0)) AS words_regained"),
            F.expr(
                "bit_and(failed & mask) FILTER (WHERE failed & bit != 0) AS always_with"
            ),
            F.expr(
                "sum(if(failed & mask = 0 AND unpassed & mask != 0, n, 0)) AS n_undecided"
            ),
        )
    )


def _build_bitmask(rules: Sequence[QualityRule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    return sum(1 << bit for bit in bits)


def _evaluate_rules(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measurements = let(
        split_words(text),
        lambda words: let(lines, lambda lines: _compute_metrics(text, words, lines)),
    )
    measured = rows.select("*", evaluate_once(measurements).alias("measured")).select(
        "*", "measured.*"
    )
    bits = (F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return measured.drop("text", "measured").withColumns(
        {
            "evaluated": F.lit(_build_bitmask(rules)).cast("long"),
            "failed": reduce(
                lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(0).cast("long")
            ),
        }
    )


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_letterless_words": F.regexp_count(
            text,
            F.lit(
                rf"(?:^|[{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
            ),
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(rf"^[{WHITESPACE_CHARS}]*+[-*•‣◦]"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _has_terminal_punctuation(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(*'.!?"”»。！？')


def _count_repeated_words(words: Column) -> Column:
    """The words that lie in a window found more than once.

    Sorting integers, each a window's hash above its position, finds the few suspects cheaply. Only
    those are sorted again by their words, so a collision of hashes changes nothing.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    suspects = F.transform(
        _filter_duplicates(keys, lambda key: F.shiftright(key, 32)), spelled
    )
    starts = F.sort_array(
        _filter_duplicates(suspects, lambda suspect: suspect["words"])["start"]
    )
    uncovered = let(
        starts,
        lambda at: F.transform(
            at, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.get(at, i + 1) - x)
        ),
    )
    return F.aggregate(uncovered, F.lit(0), lambda total, n: total + n)


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key occurs more than once. Sorting the values must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(F.get(ordered, i - 1)))
            | (key(x) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(values), beside_an_equal)
