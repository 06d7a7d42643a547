from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from jsoncells.llm.encoding import get_tokenizer_path
from jsoncells.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential, used only for testing.
FAKE_AWS_KEY = "AKIA" + "TEST" * 4


def test_each_stage_processes_previous_stage_output(spark):
    texts = {n: generate_prose(n, 80) for n in range(30)} | {
        30: f"{generate_prose(30, 80)} {FAKE_AWS_KEY}",
        31: generate_prose(31, 12_000),
    }
    texts |= {40: texts[0], 41: texts[1] + " tail"} | {
        50 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows = [
        (
            doc_id,
            text,
            None,
            {30: "b", 2: None}.get(doc_id, "a"),
            len(text) if text else None,
        )
        for doc_id, text in texts.items()
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[3]], DOCUMENT_SCHEMA).coalesce(2),
        "failed",
        "draw",
    )
    results, expected_dtypes = {}, df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        df = stored(stage(spark, df, "unused"))
        results[name] = df.collect()

    assert sorted(row.doc_id for row in results["quality_rules"]) == sorted(
        [*range(32), 3, 40, 41]
    )
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(range(32))
    redacted_texts = {
        doc_id: texts[doc_id].replace(FAKE_AWS_KEY, "[SECRET]") for doc_id in range(32)
    }
    assert {
        row.doc_id: row.text
        for row in results["secret_scan"]
        if row.n_chars == len(row.text)
    } == redacted_texts
    copy_counts = Counter(row.doc_id for row in results["mix_sources"])
    assert (
        copy_counts[30] == copy_counts[2] == 3
        and max(copy_counts[doc_id] for doc_id in range(3, 30)) == 1
    )

    token_ids_by_row = {}
    for piece in sorted(results["packing"], key=lambda piece: piece.start):
        token_ids_by_row.setdefault((piece.doc_id, piece.row_id), []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert Counter(doc_id for doc_id, _ in token_ids_by_row) == copy_counts
    assert all(
        piece.step is not None and piece.rank in range(8)
        for piece in results["packing"]
    )
    assert all(
        tokenizer.decode(token_ids[:-1]) == redacted_texts[doc_id]
        for (doc_id, _), token_ids in token_ids_by_row.items()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
