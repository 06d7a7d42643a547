"""Jobs that share cached records match standalone jobs and read fewer rows."""

import json
import uuid
from collections import Counter
from datetime import datetime

import pytest

from jsoncells import (
    SharedRecords,
    Snapshots,
    flatten_and_route,
    flatten_table,
    import_lines,
)
from jsoncells.sources.tables import CATALOG_PREFIX, BucketedCellTable, open_cell_table
from tests.support import brute_force as bf
from tests.support.data import QUERIES, assert_same_rows, write_cells, write_dataset
from tests.support.work import work_of

RECORD_COLUMN = ("data", "json")
N_LINES = 1000
# Synthetic test data, including the malformed JSON.
EDGE_CASE_WRITES = [
    (b"twice", *RECORD_COLUMN, '{"author":"ann","link":"l","link":"m"}', 1),
    (b"twice", *RECORD_COLUMN, '{"author":"ann","link":"l","link":"m"}', 1),
    (b"edited", *RECORD_COLUMN, '{"link":"old"}', 1),
    (b"edited", *RECORD_COLUMN, '{"author":"bo"}', 2),
    (b"removed", *RECORD_COLUMN, '{"link":"gone"}', 1),
    (b"removed", *RECORD_COLUMN, None, 2),
    (None, *RECORD_COLUMN, '{"link":"no key"}', 1),
    (b"no version", *RECORD_COLUMN, '{"link":"l"}', None),
    (b"null", *RECORD_COLUMN, '{"link":"l","title":null}', 1),
    (b"empty", *RECORD_COLUMN, "{}", 1),
    (b"", *RECORD_COLUMN, "", 1),
    (b"cut", *RECORD_COLUMN, '{"author":', 1),
    (b"other", "data", "draft", '{"link":"draft"}', 1),
]


@pytest.fixture(params=["folder", "bucketed"])
def new_table(request, spark, tmp_path):
    def create_table(writes=()):
        name = f"cells_{uuid.uuid4().hex}"
        folder = write_cells(tmp_path / name, writes)
        if request.param == "folder":
            return folder
        table = BucketedCellTable.create(spark, name, 2)
        if writes:
            table.append(spark.read.parquet(folder))
        return CATALOG_PREFIX + name

    return create_table


@pytest.fixture
def feed(tmp_path):
    records = (
        json.dumps({"author": f"a{n % 3}", "link": f"l{n}"}) for n in range(N_LINES)
    )
    lines = [
        ("file", n, line, None, datetime(2024, 3, 1)) for n, line in enumerate(records)
    ]
    return write_dataset(tmp_path, feed_lines=lines)


def stored(spark, table):
    return {
        tuple(cell[:3]): cell.value
        for cell in open_cell_table(spark, table).current().collect()
    }


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_shared_cache_preserves_cells_counters_and_rejects_for_edge_cases(
    spark, new_table, tmp_path
):
    source = new_table(EDGE_CASE_WRITES)

    def run_jobs(shared):
        flat, info, link = (new_table() for _ in range(3))
        reject_paths = [str(tmp_path / uuid.uuid4().hex) for _ in range(2)]
        counters = [
            flatten_table(spark, source, *RECORD_COLUMN, flat, reject_paths[0], shared),
            flatten_and_route(
                spark,
                source,
                *RECORD_COLUMN,
                info,
                link,
                reject_paths[1],
                shared=shared,
            ),
        ]
        rejected = [
            Counter(Snapshots(spark, folder).read().collect())
            for folder in reject_paths
        ]
        return (
            counters,
            rejected,
            [stored(spark, table) for table in (flat, info, link)],
        )

    baseline = run_jobs(None)
    with SharedRecords(spark) as shared:
        assert run_jobs(shared) == baseline
    assert [(counters.n_valid, counters.n_error) for counters in baseline[0]] == [
        (3, 4),
        (3, 4),
    ]


def test_source_writes_invalidate_shared_cache(spark, new_table):
    source = new_table(
        [(b"k", *RECORD_COLUMN, '{"json":{"link":"inner"},"link":"outer"}', 1)]
    )
    link = new_table()
    with SharedRecords(spark) as shared:
        flatten_table(spark, source, *RECORD_COLUMN, source, shared=shared)
        assert (
            flatten_table(
                spark, source, *RECORD_COLUMN, new_table(), shared=shared
            ).n_written
            == 1
        )
        import_lines(
            spark.sql("""SELECT '{"link":"new"}' AS line"""), source, *RECORD_COLUMN
        )
        flatten_and_route(
            spark, source, *RECORD_COLUMN, new_table(), link, shared=shared
        )
    assert sorted(stored(spark, link).values()) == ["inner", "new"]


def test_shared_cache_is_replaced_for_different_input_and_released_on_failure(
    spark, tmp_path
):
    source = write_cells(tmp_path / "source", EDGE_CASE_WRITES)
    initial_rdd_ids = get_cached_rdd_ids(spark)
    flat, info, link, rejects = (
        str(tmp_path / name) for name in ("flat", "info", "link", "rejects")
    )
    with pytest.raises(InterruptedError), SharedRecords(spark) as shared:
        assert (
            flatten_table(spark, source, "data", "draft", flat, shared=shared).n_rows
            == 1
        )
        assert (
            flatten_table(spark, source, *RECORD_COLUMN, flat, shared=shared).n_rows
            == 7
        )
        flatten_and_route(
            spark,
            source,
            *RECORD_COLUMN,
            info,
            link,
            rejects,
            require_all_routes=True,
            shared=shared,
        )
        assert len(get_cached_rdd_ids(spark) - initial_rdd_ids) == 1
        raise InterruptedError
    assert not get_cached_rdd_ids(spark) - initial_rdd_ids
    assert (b"edited", '{"author":"bo"}', "missing_route") in Snapshots(
        spark, rejects
    ).read().collect()


def test_first_job_adds_no_shuffle_and_second_reads_only_from_cache(
    spark, new_table, feed
):
    source = new_table(
        [
            (key, *RECORD_COLUMN, line, 1)
            for key, line in bf.index_lines_by_hash(feed).items()
        ]
    )
    flat, info, link = (new_table() for _ in range(3))
    with work_of(spark) as baseline_metrics:
        counters = flatten_table(spark, source, *RECORD_COLUMN, flat)
    with SharedRecords(spark) as shared:
        with work_of(spark) as first_metrics:
            assert (
                flatten_table(spark, source, *RECORD_COLUMN, flat, shared=shared)
                == counters
            )
        with work_of(spark) as second_metrics:
            assert (
                flatten_and_route(
                    spark, source, *RECORD_COLUMN, info, link, shared=shared
                )
                == counters
            )
    assert (first_metrics.rows_shuffled, second_metrics.rows_shuffled) == (
        baseline_metrics.rows_shuffled,
        0,
    )
    assert (
        first_metrics.rows_read // N_LINES,
        second_metrics.rows_read // N_LINES,
    ) == (1, 0)


def test_jobs_on_named_tables_share_one_scan_to_flatten_and_route(spark, feed):
    with work_of(spark) as metrics:
        cells_df = QUERIES["run_jobs_on_named_tables"](spark, feed.folder)
    # One scan each for bucket sizing, import and count, plus one shared by flatten and route.
    assert metrics.rows_read // N_LINES == 4
    assert metrics.rows_shuffled // N_LINES == 1
    assert_same_rows(cells_df.collect(), bf.run_jobs_on_named_tables(feed))


def test_jobs_by_name_share_one_scan_and_shuffle_to_flatten_and_route(spark, feed):
    with work_of(spark) as metrics:
        counters_df = QUERIES["run_jobs_by_name"](spark, feed.folder)
    # One scan each for import, count and flatten/route. The count may first repartition a small table across cores.
    assert metrics.rows_read // N_LINES == 3
    assert metrics.rows_shuffled // N_LINES <= 4
    assert_same_rows(counters_df.collect(), bf.run_jobs_by_name(feed))


def test_jobs_by_name_skip_nulls_deduplicate_and_count_invalid_lines(spark, tmp_path):
    lines = [
        ("file", n, write[3], None, datetime(2024, 3, 1))
        for n, write in enumerate(EDGE_CASE_WRITES)
    ]
    counters_df = QUERIES["run_jobs_by_name"](
        spark, write_dataset(tmp_path, feed_lines=lines).folder
    )
    assert sorted(counters_df.collect()) == [
        ("count", None, 11, 11, 2, 9, 2),
        ("flatten", None, 11, 11, 7, 4, 8),
        ("import", 12, None, None, None, None, 11),
        ("route", None, 11, 11, 7, 4, 8),
    ]
