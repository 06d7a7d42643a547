"""Jobs produce the same results on bucketed tables, without shuffling records."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from jsoncells import cli
from jsoncells.plans import flattening, importing
from jsoncells.sources import tables
from jsoncells.sources.datasets import SCHEMAS, read_table, table_path
from jsoncells.streaming.ingest import stream_import
from jsoncells.streaming.runtime import stream_rows
from tests.support import brute_force as bf
from tests.support.data import QUERIES, assert_same_rows, write_dataset, write_table

RECORD_COLUMN = ("data", "json")


@pytest.fixture
def new_table(spark):
    return lambda: cli.run_job(
        spark, ["create", "-t", f"cells_{uuid.uuid4().hex}", "--buckets", "8"]
    )["table"]


@pytest.fixture
def shuffles(monkeypatch):
    """Record the number of shuffles in the physical plan of each table write."""
    counts, original_appending = [], tables._appending

    def record_shuffle_count(df):
        counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return original_appending(df)

    monkeypatch.setattr(tables, "_appending", record_shuffle_count)
    return counts


def stored(spark, table):
    return {
        tuple(cell[:3]): cell.value
        for cell in tables.open_cell_table(spark, table).current().collect()
    }


def test_only_the_import_shuffles(spark, odd, new_table, shuffles, tmp_path):
    source, flat, info, link = (new_table() for _ in range(4))
    import_result = importing.import_lines(
        read_table(spark, odd.folder, "feed_lines"), source, *RECORD_COLUMN
    )
    flattening.flatten_table(spark, source, *RECORD_COLUMN, flat)
    flattening.flatten_and_route(spark, source, *RECORD_COLUMN, info, link)
    count_result = cli.run_job(
        spark,
        ["count", "-t", source, "-c", "data:json", "-o", str(tmp_path / "report")],
    )

    assert shuffles == [1, 0, 0, 0]
    assert (
        stored(spark, flat)
        == stored(spark, info) | stored(spark, link)
        == bf.flatten_records(bf.index_lines_by_hash(odd))
    )
    assert (import_result.n_lines, count_result.n_valid) == (
        len(odd.feed_lines),
        len(bf.extract_authors(bf.index_lines_by_hash(odd))),
    )


def test_routing_into_bucketed_source_does_not_read_its_own_output(
    spark, odd, new_table
):
    source, link = new_table(), new_table()
    tables.open_cell_table(spark, source).append(
        read_table(spark, odd.folder, "json_cells")
    )
    importing.import_lines(
        spark.sql("""SELECT '{"json":{"link":1},"link":2}' AS line"""),
        source,
        *RECORD_COLUMN,
    )
    flattening.flatten_and_route(spark, source, *RECORD_COLUMN, source, link)
    expected = [
        value
        for cell, value in bf.flatten_records(bf.get_record_texts(odd)).items()
        if cell[2] == "link"
    ]
    assert sorted(stored(spark, link).values()) == sorted([*expected, "2"])


def test_bucketed_table_can_be_compacted_after_streaming_import(
    spark, odd, new_table, tmp_path
):
    table = new_table()
    for batch in range(2):
        write_table(
            tmp_path / f"inbox/{batch}.parquet", "feed_lines", odd.feed_lines[batch::2]
        )
    lines_df = stream_rows(
        spark, str(tmp_path / "inbox"), SCHEMAS["feed_lines"], files_per_batch=1
    )
    stream_import(
        lines_df, table, *RECORD_COLUMN, str(tmp_path / "progress")
    ).awaitTermination()
    assert len(tables.open_cell_table(spark, table).compact()) >= 2 * 8
    assert stored(spark, table) == {
        (key, *RECORD_COLUMN): line for key, line in bf.index_lines_by_hash(odd).items()
    }


def test_bucket_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    def get_max_partition_size(n_lines):
        records = (
            json.dumps({"author": f"a{n:05}", "link": f"l{n:05}"})
            for n in range(n_lines)
        )
        lines = [
            ("file", n, line, None, datetime(2024, 3, 1))
            for n, line in enumerate(records)
        ]
        data = write_dataset(tmp_path / str(n_lines), feed_lines=lines)
        cells_df = QUERIES["run_jobs_on_named_tables"](spark, data.folder)
        assert_same_rows(cells_df.collect(), bf.run_jobs_on_named_tables(data))
        partition_sizes_df = (
            cells_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        return max(n for _, n in partition_sizes_df.collect())

    monkeypatch.setattr(tables, "BUCKET_BYTES", 20_000, raising=False)
    assert get_max_partition_size(4800) < 1.5 * get_max_partition_size(1600)


def test_bucketed_table_uses_zstd_compression(spark, odd, new_table):
    table = tables.open_cell_table(spark, new_table())
    table.append(read_table(spark, odd.folder, "json_cells"))
    assert {path.split(".")[-2] for path in table.writes().inputFiles()} == {"zstd"}


def test_rejects_unbucketed_catalog_table(spark):
    tables.create_empty_df(spark, tables.CELL_SCHEMA).write.saveAsTable("plain_cells")
    with pytest.raises(ValueError, match="not bucketed"):
        tables.open_cell_table(spark, "table:plain_cells")


def test_rejects_missing_table_before_any_write(spark, odd, new_table):
    info = new_table()
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        flattening.flatten_and_route(
            spark,
            table_path(odd.folder, "json_cells"),
            *RECORD_COLUMN,
            info,
            "table:missing",
        )
    assert not stored(spark, info)
