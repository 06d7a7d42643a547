"""Check that multi-step jobs produce the same results when executors are lost between steps."""

from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from jsoncells.llm import queries, search
from tests.llm.support import generate_prose


@contextmanager
def losing_executors(spark):
    """Drop all shuffle output and cached blocks after every write and checkpoint. Yields the lost shuffle IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    jsc = spark.sparkContext._jsc
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager_master = spark_env.blockManager().master()
    shuffle_id_bounds = [jsc.sc().newShuffleId()]
    lost_shuffle_ids = []

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            shuffle_id_bounds.append(jsc.sc().newShuffleId())
            for shuffle_id in filter(
                map_output_tracker.containsShuffle, range(*shuffle_id_bounds[-2:])
            ):
                map_output_tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                lost_shuffle_ids.append(shuffle_id)
            for rdd_id in list(jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, True)
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in (
            (DataFrameWriter, "parquet"),
            (type(spark.range(0)), "checkpoint"),
        ):
            patch.setattr(
                cls, method_name, with_executor_loss(getattr(cls, method_name))
            )
        yield lost_shuffle_ids


def test_pipeline_packs_same_tokens_after_executor_loss(spark, tmp_path):
    def collect_packed_documents():
        token_ids_by_doc = {}
        for segment in sorted(
            corpus_pipeline.run(spark, str(tmp_path)).collect(),
            key=lambda segment: segment.start,
        ):
            token_ids_by_doc.setdefault(
                (segment.doc_id, segment.row_id), bytearray()
            ).extend(segment.ids)
        return Counter(
            (doc_id, bytes(token_ids))
            for (doc_id, _), token_ids in token_ids_by_doc.items()
        )

    rows = [
        (i, generate_prose(i % 40, 90) + " tail" * (i // 40), "abc"[i % 3])
        for i in range(60)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with losing_executors(spark) as lost_shuffle_ids:
        result_after_loss = collect_packed_documents()
    assert (
        lost_shuffle_ids
        and result_after_loss
        and result_after_loss == collect_packed_documents()
    )


def test_multi_pass_search_finds_same_vectors_after_executor_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_VALUES", 1000)
    rows = list(enumerate(np.random.default_rng(0).normal(0, 1, (200, 4)).tolist()))
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with losing_executors(spark) as lost_shuffle_ids:
        result_after_loss = sorted(
            queries.nearest_embeddings(spark, str(tmp_path)).collect()
        )
    assert lost_shuffle_ids and len(result_after_loss) == 20
    assert result_after_loss == sorted(
        queries.nearest_embeddings(spark, str(tmp_path)).collect()
    )
