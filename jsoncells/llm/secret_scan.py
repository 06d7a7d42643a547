"""Incremental secret scanning over every version of every text, backed by a ledger of past scans.

Texts are content-addressed: a blob is identified by its SHA-256, wherever and whenever it occurs. The
ledger records which rule versions were applied to each blob, and their findings. A scan processes only
the (blob, rule version) pairs missing from the ledger, and the findings are then joined back to all
rows that contain the blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.llm.batches import map_blocks, pickle_by_value
from jsoncells.llm.expressions import sanitize_text, wrap_original_row
from jsoncells.operators.joins import fits_broadcast, broadcast_or_salted_join
from jsoncells.sources import filesystem
from jsoncells.workspace import stored

REDACTION_PLACEHOLDER = "[SECRET]"
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<rule: string, start: long, end: long>>"

_SPANS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_LOCATION_COLUMNS = ["blob", "place"]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret. Finds leftmost matches, skipping those whose ``group`` is too short."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule automatically triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:\s*[\w+/=]+)*+(?:\s*-----END [A-Z ]{0,45}-----)?",
    ),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


class BlobLedger:
    """An append-only Parquet directory with one row per blob and scan.

    Each row holds both the applied rule versions and their findings, so partial output from an
    interrupted scan is still valid, and the next scan processes the remainder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """Return all ledger entries."""
        if not filesystem.list_names(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def scan(
        self,
        history: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Update the ledger with the ``text`` of every row, and return the findings for each row.

        Returns ``key`` (a struct of the ``keys``, such as a path and a revision), ``blob`` and ``spans``.
        A span has ``kind, start, end`` in code points, end exclusive; spans are sorted by start, then by rule
        order. Null text is treated as empty. Keys may be null or duplicated: each input row gets its own result.
        """
        row_blobs = self.update(history, keys, rules)
        with_findings = broadcast_or_salted_join(
            row_blobs, self.findings(rules), ["blob"], "left"
        )
        return with_findings.select(
            "key", "blob", F.coalesce("spans", F.array()).alias("spans")
        )

    def update(
        self,
        history: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Scan and record the (blob, rule version) pairs not yet in the ledger; return each row's ``key`` and ``blob``."""
        hashed_texts = history.select(
            F.struct(*keys).alias("key"),
            F.xxhash64(*keys).alias("place"),
            sanitize_text(),
        )
        hashed_texts = hashed_texts.withColumn("blob", _content_hash())
        row_blobs = stored(hashed_texts.drop("text"))
        _scan_blobs(self._unseen(hashed_texts, row_blobs, rules), rules).write.mode(
            "append"
        ).parquet(self.path)
        return row_blobs.select("key", "blob")

    def findings(self, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Return ``blob, spans`` for blobs with at least one match from the given rule versions."""
        kinds = F.lit([rule.kind for rule in rules])
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        ).cast("int")
        spans = (
            self.entries()
            .select("blob", F.inline("spans"))
            .withColumn("listed", rule_position)
            .where("listed > 0")
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "listed", "end")))

        def resolve_kind(span: Column) -> Column:
            kind = F.element_at(kinds, span["listed"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return stored(
            spans.groupBy("blob").agg(
                F.transform(sorted_spans, resolve_kind).alias("spans")
            )
        )

    def _unseen(
        self, hashed_texts: DataFrame, row_blobs: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return ``blob, text, rules`` for each blob with unapplied rule versions, read from one of its locations."""
        versions = F.lit([rule.version for rule in rules])
        applied_versions = (
            self.entries()
            .groupBy("blob")
            .agg(F.expr("flatten(collect_set(rules)) AS seen"))
        )
        pending = stored(
            row_blobs.groupBy("blob")
            .agg(F.expr("min(place) AS place"))
            .join(applied_versions, "blob", "left")
            .where(
                F.col("seen").isNull() | (F.size(F.array_except(versions, "seen")) > 0)
            )
        )
        # Avoid shuffling the texts by broadcasting either the rows to scan (few in an update) or the rest (few on a first run).
        lookup = pending.withColumn("skip", F.lit(False))
        join_type = "inner"
        if 2 * pending.where("seen IS NULL").count() > row_blobs.count():
            skipped = (
                row_blobs.select(*_LOCATION_COLUMNS)
                .distinct()
                .join(pending, _LOCATION_COLUMNS, "left_anti")
            )
            overrides = lookup.where("seen IS NOT NULL").union(
                skipped.selectExpr("*", "NULL", "true")
            )
            lookup, join_type = stored(overrides), "left"
        candidates = hashed_texts.join(
            F.broadcast(lookup) if fits_broadcast(lookup) else lookup,
            _LOCATION_COLUMNS,
            join_type,
        )
        missing_versions = F.array_except(versions, F.coalesce("seen", F.array()))
        return candidates.where("skip IS NOT TRUE").select(
            "blob", "text", missing_versions.alias("rules")
        )


def redact(
    documents: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Scan ``doc_id, text`` and return every row with its secrets replaced by ``placeholder``.

    Adjacent or overlapping spans are merged into one placeholder. Texts without secrets, null texts
    and all other columns are unchanged.
    """
    ledger.update(documents, ["doc_id"], rules)
    rows = wrap_original_row(documents, "doc_id", _content_hash().alias("blob"))
    with_findings = broadcast_or_salted_join(
        rows, ledger.findings(rules), ["blob"], "left"
    )

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _redact_spans(text, text_spans, placeholder)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    text = F.col("original.text")
    redacted_text = F.arrow_udf(pickle_by_value(redact_batch), "string")(
        F.when(F.col("spans").isNotNull(), text), "spans"
    )
    return with_findings.select(
        F.col("original")
        .withField("text", F.coalesce(redacted_text, text))
        .alias("row")
    ).select("row.*")


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_block(block: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [
                (version, start, end)
                for version in versions
                for start, end in rules_by_version[version].find(text)
            ]
            for text, versions in zip(
                block["text"].to_pylist(), block["rules"].to_pylist()
            )
        ]
        return pa.record_batch(
            {
                "blob": block["blob"],
                "rules": block["rules"],
                "spans": pa.array(spans, _SPANS_TYPE),
            }
        )

    return map_blocks(pending_blobs, scan_block, LEDGER_SCHEMA)


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not parts:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
