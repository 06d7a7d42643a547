"""Tests for tables, snapshots, text files and the workspace."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from jsoncells.operators.deliveries import find_invalid_lines
from jsoncells.sources import filesystem, text_files
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import CellTable, RoutedTables
from jsoncells.workspace import Workspace, get_checkpoint_dir
from tests.support.data import write_cells, write_table

CELL_VALUE_SCHEMA = "row_key binary, family string, qualifier string, value string"


def values(table):
    return {cell.qualifier: cell.value for cell in table.current().collect()}


def test_upsert_replaces_only_target_cell_even_with_future_version(spark, tmp_path):
    table = CellTable(
        spark,
        write_cells(
            tmp_path, [(b"k", "data", "a", "1", 2**62), (b"k", "data", "b", "2", 1)]
        ),
    )
    for value in "34":
        table.upsert(
            spark.createDataFrame([(b"k", "data", "a", value)], CELL_VALUE_SCHEMA)
        )
    assert values(table) == {"a": "4", "b": "2"}


def test_upsert_raises_on_version_overflow(spark, tmp_path):
    table = CellTable(
        spark, write_cells(tmp_path, [(b"k", "data", "a", "1", 2**63 - 1)])
    )
    with pytest.raises(OverflowError):
        table.upsert(
            spark.createDataFrame([(b"k", "data", "a", "2")], CELL_VALUE_SCHEMA)
        )


def test_uncommitted_files_from_killed_job_are_ignored(spark, tmp_path):
    table = CellTable(spark, write_cells(tmp_path, [(b"k", "data", "a", "1", 1)]))
    write_table(
        tmp_path / "_temporary/0/task_1_0_m_0/part-0.parquet",
        "json_cells",
        [(b"k", "data", "a", "lost", 2)],
    )
    table.upsert(spark.createDataFrame([(b"k", "data", "b", "2")], CELL_VALUE_SCHEMA))
    assert values(table) == {"a": "1", "b": "2"}


def test_scan_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        CellTable(spark, str(tmp_path / "missing")).scan("data", "json")


@pytest.mark.parametrize("order", [1, -1])
def test_compaction_is_safe_to_interrupt_after_any_file_deletion(
    spark, tmp_path, order
):
    table = CellTable(
        spark,
        write_cells(
            tmp_path, [(b"k", "data", qualifier, "old", 1) for qualifier in "abc"]
        ),
    )
    table.upsert(
        spark.createDataFrame(
            [(b"k", "data", "a", "new"), (b"k", "data", "b", None)], CELL_VALUE_SCHEMA
        ).coalesce(1)
    )
    for obsolete_file in table.compact()[::order]:
        assert values(table) == {"a": "new", "c": "old"}
        (tmp_path / obsolete_file).unlink()
    assert values(table) == {"a": "new", "c": "old"}
    assert table.writes().where("value IS NOT NULL").count() == 2


def test_each_route_is_stored_as_separate_cell_table(spark, tmp_path):
    tables = RoutedTables(spark, str(tmp_path))
    for value in ("old", "new"):
        rows = [
            ("people", b"k", "data", "author", value),
            ("words", b"k", "data", "title", value),
        ]
        tables.upsert(spark.createDataFrame(rows, f"route string, {CELL_VALUE_SCHEMA}"))
    for obsolete_file in tables.compact():
        (tmp_path / obsolete_file).unlink()
    assert values(CellTable(spark, str(tmp_path / "route=people.cells"))) == {
        "author": "new"
    }
    assert tables.writes().count() == 2


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.publish(spark.range(1), number=9)
    snapshots.publish(spark.range(2))
    (tmp_path / "11_stopped").mkdir()
    assert (snapshots.number(), snapshots.read().count()) == (10, 2)
    snapshots.publish(spark.range(3))
    assert (snapshots.number(), snapshots.read().count()) == (11, 3)


GZIPPED_LINES = gzip.compress(b'{"a":1}\n' * 1000)


# These gzip files are intentionally corrupt.
@pytest.mark.parametrize(
    "body",
    [
        GZIPPED_LINES[:30],
        GZIPPED_LINES[:-4],
        GZIPPED_LINES[:-8] + b"\0" * 8,
        b"not packed",
    ],
    ids=["cut", "trailer", "checksum", "plain"],
)
def test_read_raises_on_corrupt_gzip_file(spark, tmp_path, body):
    (tmp_path / "lines.gz").write_bytes(body)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        text_files.read_lines(spark, str(tmp_path)).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"bad {n}" if n % 7 == 0 else f'{{"n":{n}}}' for n in range(1, 501)]
    for file_name in ("a.txt", "b.txt"):
        (tmp_path / file_name).write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "401")
    try:
        lines_df = text_files.read_lines_with_positions(spark, str(tmp_path))
        assert lines_df.select("split_start").distinct().count() > 10
        invalid_rows = find_invalid_lines(lines_df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in invalid_rows) == sorted(
        [(n, f"bad {n}") for n in range(7, 501, 7)] * 2
    )


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("a/../../b", b"x\n")], "file_name string, body binary"
    )
    assert text_files.unpack_files(archive_df, str(tmp_path / "my files")) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["my files"]
    assert text_files.read_lines(spark, str(tmp_path / "my files")).first().line == "x"


def test_workspace_is_under_checkpoint_dir_and_rejects_deletes_outside_its_root(spark):
    workspace = Workspace(spark)
    other_workspace = Workspace(spark)
    assert workspace.root.startswith(
        filesystem.qualify_path(spark, get_checkpoint_dir(spark))
    )
    filesystem.make_folder(spark, other_workspace.root)
    with pytest.raises(ValueError):
        workspace.discard([f"../{Path(other_workspace.root).name}"])
    assert filesystem.exists(spark, other_workspace.root)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
