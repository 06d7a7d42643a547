"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.llm import mixing, near_duplicates, packing, quality, secret_scan
from jsoncells.llm.encoding import get_tokenizer_path
from jsoncells.llm.queries import read_table
from jsoncells.workspace import Workspace, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no id or no words never match and are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(percent=80, shingle_words=5)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    ledger = secret_scan.BlobLedger(spark, Workspace(spark).path("ledger"))
    redacted_df = secret_scan.redact(docs, ledger)
    if "n_chars" not in docs.columns:
        return redacted_df
    has_placeholder = F.col("text").contains(secret_scan.REDACTION_PLACEHOLDER)
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn(
        "n_chars", F.when(has_placeholder, text_length).otherwise(F.col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three epochs) to match cyclic source weights of 1, 2 and 3.

    The total word count is roughly preserved. Null is treated as a separate source and ordered last.
    """
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs), budget=1.0, max_epochs=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their ids and steps. Null text is empty."""
    return packing.pack_into_steps(docs, get_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
