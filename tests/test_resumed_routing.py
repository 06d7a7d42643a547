"""A routing job interrupted between table writes skips completed outputs on restart, unless something has changed."""

import uuid
from collections import Counter
from types import SimpleNamespace

import pytest

from jsoncells import Snapshots, flatten_and_route, import_lines
from jsoncells.sources.tables import (
    CATALOG_PREFIX,
    BucketedCellTable,
    KeyedTable,
    open_cell_table,
)
from tests.support.data import write_cells, write_table
from tests.support.work import work_of
from tests.test_shared_records import RECORD_COLUMN, EDGE_CASE_WRITES, stored


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory that builds routing job arguments with an isolated source and outputs."""

    def create_job(writes=EDGE_CASE_WRITES, buckets=None, **options):
        folder = tmp_path / uuid.uuid4().hex
        outputs = {name: str(folder / name) for name in ("info", "link", "rejects")}
        for name, n_buckets in (buckets or {}).items():
            outputs[name] = (
                CATALOG_PREFIX
                + BucketedCellTable.create(
                    spark, f"{name}_{folder.name}", n_buckets
                ).name
            )
        source = write_cells(folder / "source", writes)
        return SimpleNamespace(
            spark=spark,
            table=source,
            family="data",
            qualifier="json",
            **outputs,
            **options,
        )

    return create_job


def interrupt_before_link_write(job):
    original_upsert = KeyedTable.upsert
    link_path = open_cell_table(job.spark, job.link).path

    def fail_on_link_upsert(self, *args):
        if self.path == link_path:
            raise InterruptedError
        original_upsert(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_link_upsert)
        flatten_and_route(**vars(job))


def read_outputs(job):
    rejected = Counter(Snapshots(job.spark, job.rejects).read().collect())
    return stored(job.spark, job.info), stored(job.spark, job.link), rejected


def get_versions(spark, table):
    return {write.version for write in open_cell_table(spark, table).writes().collect()}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"require_all_routes": True},
        {"buckets": {"info": 2, "link": 3}},
        {"writes": []},
    ],
    ids=["odd rows", "strict", "bucketed", "empty"],
)
def test_restart_writes_only_links_and_matches_uninterrupted_run(
    spark, new_job, options
):
    job = new_job(**options)
    baseline_job = new_job(**options)
    interrupt_before_link_write(job)
    with work_of(spark) as restart_metrics:
        counters = flatten_and_route(**vars(job))
    assert counters == flatten_and_route(**vars(baseline_job))
    assert read_outputs(job) == read_outputs(baseline_job)
    assert restart_metrics.rows_written == len(stored(spark, job.link))
    assert get_versions(spark, job.info) == get_versions(spark, job.link)


EDITED_CELLS = [
    (b"twice", "data", name, "edited", 2**62) for name in ("author", "link")
]
CHANGES = {
    "line imported": lambda job: import_lines(
        job.spark.sql("""SELECT '{"id":1}' AS line"""), job.table, *RECORD_COLUMN
    ),
    "source file replaced": lambda job: write_cells(
        job.table, [(b"new", *RECORD_COLUMN, '{"id":1,"link":"l"}', 1)]
    ),
    "info edited": lambda job: write_table(
        f"{job.info}/edit.parquet", "info_cells", EDITED_CELLS[:1]
    ),
    "link edited": lambda job: write_table(
        f"{job.link}/edit.parquet", "link_cells", EDITED_CELLS[1:]
    ),
    "rejects superseded": lambda job: Snapshots(job.spark, job.rejects).publish(
        job.spark.range(1)
    ),
    "other link field": lambda job: setattr(job, "link_field", "author"),
    "strict": lambda job: setattr(job, "require_all_routes", True),
    "job finished": lambda job: flatten_and_route(**vars(job)),
}


@pytest.mark.parametrize("change", CHANGES)
def test_restart_rewrites_all_outputs_after_any_change(spark, new_job, change):
    job = new_job()
    interrupt_before_link_write(job)
    CHANGES[change](job)
    with work_of(spark) as restart_metrics:
        counters = flatten_and_route(**vars(job))
    assert restart_metrics.rows_written == counters.n_written + counters.n_error
    assert "edited" not in (stored(spark, job.info) | stored(spark, job.link)).values()
