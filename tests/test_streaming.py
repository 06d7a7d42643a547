"""Test that streaming jobs produce correct results after each micro-batch and recover from mid-batch failures."""

import json
import os
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from jsoncells.operators.joins import find_skewed_keys
from jsoncells.queries.common import (
    read_current_cells,
    read_routed_cells,
    hex_encode_keys,
)
from jsoncells.sources.datasets import SCHEMAS
from jsoncells.sources.tables import KeyedTable
from jsoncells.streaming import counters, ingest, pairing, sessions
from jsoncells.streaming.runtime import stream_lines, stream_rows
from jsoncells.workspace import session_settings
from tests.support import plain_json as pj
from tests.support.brute_force import EXPECTED
from tests.support.data import assert_same_rows, write_dataset, write_table


def _build_import_job(spark, path):
    def read_output(input_data):
        assert ingest.lines_read(spark, path("progress")) == len(input_data.feed_lines)
        return read_current_cells(spark, path("out"))

    return (
        lambda lines_df: ingest.stream_import(
            lines_df, path("out"), "data", "json", path("progress")
        ),
        read_output,
    )


def _build_route_job(spark, path):
    def read_output(input_data):
        rejected_rows = (
            ingest.rejected_lines_table(spark, path("bad"))
            .current()
            .select("value", "error")
            .collect()
        )
        validation_results = {
            (r.line, pj.flatten_error(r.line)) for r in input_data.feed_lines
        }
        assert_same_rows(
            rejected_rows,
            [(line, error) for line, error in validation_results if error],
        )
        return read_routed_cells(spark, path("out"), path("link"))

    job_paths = [path(name) for name in ("out", "link", "bad", "progress")]
    return (
        lambda lines_df: ingest.stream_flatten_and_route(lines_df, "data", *job_paths),
        read_output,
    )


def _build_upsert_job(spark, path):
    def read_output(input_data):
        invalid_puts = {
            put
            for put in input_data.cell_puts
            if not all(put[1:4]) or put.value is None
        }
        quarantined_df = ingest.quarantined_puts_table(spark, path("bad")).current()
        assert_same_rows(
            quarantined_df.drop("error", "version").collect(), invalid_puts
        )
        return hex_encode_keys(ingest.put_table(spark, path("out")).current())

    return (
        lambda puts_df: ingest.stream_upsert(
            puts_df, path("out"), path("bad"), path("progress")
        ),
        read_output,
    )


def _pairs(spark, path):
    def start_query(info_df, link_df):
        return pairing.stream_pairs(
            info_df, link_df, "data", path("out"), path("progress")
        )

    return start_query, lambda input_data: hex_encode_keys(
        pairing.read_paired_writes(spark, path("out"))
    )


def _make_keyed_job_builder(job, table_factory, *column_args):
    def build_job(spark, path):
        def start_query(stream_df):
            return job(stream_df, *column_args, path("out"), path("progress"))

        return start_query, lambda input_data: table_factory(
            spark, path("out")
        ).current().drop("version")

    return build_job


JOBS = {
    "stream_import_lines": (_build_import_job, ["feed_lines"]),
    "stream_flatten_and_route": (_build_route_job, ["feed_lines"]),
    "stream_upsert_cells": (_build_upsert_job, ["cell_puts"]),
    "stream_count_by_field": (
        _make_keyed_job_builder(
            counters.stream_count_by_field, counters.field_counts, "data", "json"
        ),
        ["json_cells"],
    ),
    "stream_hourly_counters": (
        _make_keyed_job_builder(
            counters.stream_hourly_counters, counters.hourly_counters
        ),
        ["feed_lines"],
    ),
    "stream_author_daily_counts": (
        _make_keyed_job_builder(counters.stream_daily_counts, counters.daily_counts),
        ["feed_lines"],
    ),
    "stream_author_sessions": (
        _make_keyed_job_builder(sessions.stream_sessions, sessions.author_sessions),
        ["feed_lines"],
    ),
    "stream_rejoin_info_link": (_pairs, ["info_cells", "link_cells"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent_after_partial_write(
    spark, odd, tmp_path, monkeypatch, name
):
    def path(dir_name):
        return str(tmp_path / dir_name)

    def append_then_fail(self, rows):
        original_append(self, rows)
        if self.path == path("out"):
            raise InterruptedError

    build_job, input_tables = JOBS[name]
    start_query, read_output = build_job(spark, path)
    original_append = KeyedTable.append
    shuffled = {
        table: random.Random(1).sample(getattr(odd, table), len(getattr(odd, table)))
        for table in input_tables
    }
    input_data = SimpleNamespace(**{table: [] for table in input_tables})
    for batch_id in range(3):
        for table in input_tables:
            write_table(
                tmp_path / table / f"{batch_id}.parquet",
                table,
                shuffled[table][batch_id::3],
            )
            getattr(input_data, table).extend(shuffled[table][batch_id::3])
        streams = [
            stream_rows(spark, path(table), SCHEMAS[table]) for table in input_tables
        ]
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(KeyedTable, "append", append_then_fail)
                start_query(*streams).awaitTermination()
        else:
            start_query(*streams).awaitTermination()
            assert_same_rows(
                read_output(input_data).collect(), EXPECTED[name](input_data)
            )


def test_late_records_merge_and_extend_sessions_in_running_query(spark, tmp_path):
    def ingest_and_get_sessions(file_name, *event_times):
        lines = (
            json.dumps({"author": "ann", "posted": f"2024-03-01T{time}Z"})
            for time in event_times
        )
        staging_file = tmp_path / file_name
        staging_file.write_text("\n".join(lines))
        if file_name == "late":
            os.utime(staging_file, (1e9, 1e9))
        staging_file.rename(input_dir / file_name)
        query.processAllAvailable()
        return sorted(
            tuple(row)[1:4]
            for row in sessions.author_sessions(spark, table_path).current().collect()
        )

    def make_timestamp(hour, minute, second=0):
        return datetime(2024, 3, 1, hour, minute, second)

    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "sessions")
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    query = sessions.stream_sessions(
        stream_lines(spark, str(input_dir)),
        table_path,
        str(tmp_path / "progress"),
        "0 seconds",
    )
    try:
        assert spark.conf.getAll == original_conf
        assert ingest_and_get_sessions("first", "10:00:00", "11:00:00") == [
            (make_timestamp(10, 0), make_timestamp(10, 0), 1),
            (make_timestamp(11, 0), make_timestamp(11, 0), 1),
        ]
        assert ingest_and_get_sessions(
            "late", "09:45:00", "10:00:00", "10:30:00", "11:30:01"
        ) == [
            (make_timestamp(9, 45), make_timestamp(11, 0), 4),
            (make_timestamp(11, 30, 1), make_timestamp(11, 30, 1), 1),
        ]
    finally:
        query.stop()


def _make_fixed_size_batch(table, batch_id):
    """Return 20 new rows with event times spanning a year, so most are late relative to earlier batches."""
    posts = (
        {"author": f"a{n % 5}", "posted": f"2023-{n % 12 + 1:02}-01T0{batch_id}:00:00Z"}
        for n in range(20)
    )
    records = map(json.dumps, posts)
    if table == "feed_lines":
        return [
            (f"file {batch_id}", n, line, None, datetime(2024, 3, 1))
            for n, line in enumerate(records)
        ]
    qualifier = {"json_cells": "json", "info_cells": "author", "link_cells": "link"}[
        table
    ]
    return [(pj.md5(line), "data", qualifier, line, 10**8) for line in records]


@pytest.mark.parametrize(
    "name",
    ["stream_count_by_field", "stream_author_sessions", "stream_rejoin_info_link"],
)
def test_input_rows_and_state_updates_are_constant_across_batches(
    spark, tmp_path, monkeypatch, name
):
    build_job, input_tables = JOBS[name]
    start_query, read_output = build_job(
        spark, lambda dir_name: str(tmp_path / dir_name)
    )
    for table in input_tables:
        for batch_id in range(10):
            write_table(
                tmp_path / table / f"{batch_id}.parquet",
                table,
                _make_fixed_size_batch(table, batch_id),
            )
            os.utime(
                tmp_path / table / f"{batch_id}.parquet",
                (1e9 + batch_id, 1e9 + batch_id),
            )
    with monkeypatch.context() as patch, session_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.delattr(KeyedTable, "writes")
        query = start_query(
            *(
                stream_rows(spark, str(tmp_path / table), SCHEMAS[table], 1)
                for table in input_tables
            )
        )
        query.awaitTermination()
    metrics = [
        (batch.numInputRows, *(s.numRowsUpdated for s in batch.stateOperators))
        for batch in query.recentProgress
    ]
    assert metrics == [metrics[0]] * 10 and metrics[0][0] == 20 * len(input_tables)
    rows_by_table = {
        table: [row for n in range(10) for row in _make_fixed_size_batch(table, n)]
        for table in input_tables
    }
    input_data = write_dataset(tmp_path / "all", **rows_by_table)
    assert_same_rows(read_output(input_data).collect(), EXPECTED[name](input_data))


def test_session_state_keeps_initial_shard_count_after_restart(spark, tmp_path):
    rng, lines = random.Random(1), []
    table_path = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    for batch_id, num_shards in enumerate([4, 64]):
        event_times = (
            f"2024-03-01T0{rng.randrange(4)}:{rng.choice(['00', '30'])}:0{rng.randrange(2)}Z"
            for _ in range(900)
        )
        posts = (
            json.dumps({"author": f"a\0{n % 300}", "posted": time})
            for n, time in enumerate(event_times)
        )
        batch_rows = [
            (f"file {batch_id}", n, line, None, datetime(2024, 3, 1))
            for n, line in enumerate(posts)
        ]
        write_table(tmp_path / f"inbox/{batch_id}.parquet", "feed_lines", batch_rows)
        lines += batch_rows
        stream_df = stream_rows(spark, str(tmp_path / "inbox"), SCHEMAS["feed_lines"])
        query = sessions.stream_sessions(
            stream_df, table_path, checkpoint_dir, shards=num_shards
        )
        query.awaitTermination()
        assert _count_python_state_updates(query) == 4
    expected = EXPECTED["stream_author_sessions"](
        write_dataset(tmp_path / "all", feed_lines=lines)
    )
    assert_same_rows(
        sessions.author_sessions(spark, table_path).current().drop("version").collect(),
        expected,
    )


def test_count_by_field_state_keeps_initial_shard_count_after_restart(spark, tmp_path):
    rng, cells = random.Random(1), []
    table_path = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    # The truncated JSON record is synthetic test data.
    payloads = [
        '{"author":',
        *(json.dumps({"author": author}) for author in ("", "a\0b", "a\0c", 7)),
    ]
    for batch_id, num_shards in enumerate([4, 64]):
        # Half of the second batch has older versions than the first, by a margin that is lost in double precision.
        versions = (2**62 + batch_id * (-1) ** n for n in range(300))
        batch_rows = [
            (n.to_bytes(2), "data", "json", rng.choice(payloads), version)
            for n, version in enumerate(versions)
        ]
        write_table(tmp_path / f"inbox/{batch_id}.parquet", "json_cells", batch_rows)
        cells += batch_rows
        stream_df = stream_rows(spark, str(tmp_path / "inbox"), SCHEMAS["json_cells"])
        query = counters.stream_count_by_field(
            stream_df, "data", "json", table_path, checkpoint_dir, shards=num_shards
        )
        query.awaitTermination()
        assert _count_python_state_updates(query) == 4
    expected = EXPECTED["stream_count_by_field"](
        write_dataset(tmp_path / "all", json_cells=cells)
    )
    assert_same_rows(
        counters.field_counts(spark, table_path).current().drop("version").collect(),
        expected,
    )


def _count_python_state_updates(query):
    (state_operator,) = (
        op for op in query.lastProgress.stateOperators if "Pandas" in op.operatorName
    )
    return state_operator.numRowsUpdated


def test_skewed_key_stays_distributed_across_tasks_after_restart(spark, tmp_path):
    rows_by_table = {
        "info_cells": [
            (b"hot", "data", "author", "ann", 10**9 + n) for n in range(120)
        ],
        "link_cells": [(b"hot", "data", "link", "l", 10**9 + n) for n in range(120)],
    }
    input_data = write_dataset(tmp_path / "all", **rows_by_table)
    (key_hash,) = find_skewed_keys(
        spark.createDataFrame(input_data.info_cells, SCHEMAS["info_cells"]),
        ["row_key"],
        pairwise=True,
    )
    table_path = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    for batch_id, skewed_keys in enumerate([{key_hash: 16}, None]):
        for table, rows in rows_by_table.items():
            write_table(
                tmp_path / table / f"{batch_id}.parquet", table, rows[batch_id::2]
            )
        streams = (
            stream_rows(spark, str(tmp_path / table), SCHEMAS[table])
            for table in rows_by_table
        )
        pairing.stream_pairs(
            *streams, "data", table_path, checkpoint_dir, busy_rows=skewed_keys
        ).awaitTermination()
    assert_same_rows(
        hex_encode_keys(pairing.read_paired_writes(spark, table_path)).collect(),
        EXPECTED["stream_rejoin_info_link"](input_data),
    )
    rows_per_task = [
        n
        for _, n in spark.read.parquet(table_path)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)


def test_import_reads_each_batch_once(spark, odd, tmp_path):
    write_table(tmp_path / "inbox/lines.parquet", "feed_lines", odd.feed_lines)
    lines_df = stream_rows(spark, str(tmp_path / "inbox"), SCHEMAS["feed_lines"])
    query = ingest.stream_import(
        lines_df, str(tmp_path / "out"), "data", "json", str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == len(odd.feed_lines)


def test_import_with_only_new_deduplicates_across_batches(spark, odd, tmp_path):
    table_path = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    batches = [odd.feed_lines[::2], odd.feed_lines, odd.feed_lines]
    for batch_id, batch_rows in enumerate(batches):
        write_table(tmp_path / f"inbox/{batch_id}.parquet", "feed_lines", batch_rows)
        lines_df = stream_rows(spark, str(tmp_path / "inbox"), SCHEMAS["feed_lines"])
        ingest.stream_import(
            lines_df, table_path, "data", "json", checkpoint_dir, only_new=True
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(table_path).select("value").collect(),
        {(row.line,) for row in odd.feed_lines},
    )
    assert ingest.lines_read(spark, checkpoint_dir) == sum(map(len, batches))
