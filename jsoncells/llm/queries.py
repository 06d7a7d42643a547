"""Queries that run the operators on a whole corpus: ``query(spark, data_dir) -> DataFrame``.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.llm import (
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    search,
    secret_scan,
    token_counts,
)
from jsoncells.llm.encoding import get_tokenizer_path
from jsoncells.sources.datasets import table_path
from jsoncells.workspace import Workspace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where("vec_id % 50 = 0")
    return search.top_inner_products(
        search.quantize(embeddings), search.quantize(queries), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the ``held_out`` third of the corpus from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    predictions = language.identify_languages(
        documents, language.train(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    documents = read_table(spark, data_dir, "documents")
    sizes = mixing.measure_documents(documents)
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(documents), budgets=[1.0], max_epochs=3
    )
    mixed = mixing.with_copy_counts(sizes, plan)
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger, with counts and a digest for the three base kinds."""
    ledger = secret_scan.BlobLedger(spark, Workspace(spark).path("ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "key.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask, and base and standard policy results."""
    ledger = quality.write_ledger(
        read_table(spark, data_dir, "documents"), Workspace(spark).path("ledger")
    )
    return ledger.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.STANDARD_POLICY.keeps().alias("kept"),
        "failed",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the scored pieces of the SentencePiece vocabulary."""
    vocabulary = token_counts.read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return each piece's position and training step."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return packing.with_steps(
        pieces.selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "tier",
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        documents, near_duplicates.SimilarityConfig(percent=85)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and their license families."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.scan(documents, licenses.train(documents))
