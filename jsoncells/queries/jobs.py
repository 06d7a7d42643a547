"""Queries that run the four core jobs in sequence through the CLI entry point."""

import uuid
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jsoncells.cli import run_job
from jsoncells.plans.sharing import SharedRecords
from jsoncells.queries.common import (
    RECORD_COLUMN,
    union_with_table_name,
    hex_encode_keys,
)
from jsoncells.sources.datasets import read_table, table_path
from jsoncells.sources.tables import (
    BUCKET_BYTES,
    CATALOG_PREFIX,
    BucketedCellTable,
    estimate_bucket_count,
    open_cell_table,
)
from jsoncells.workspace import Workspace

_COUNTER_COLUMNS = ("n_lines", "n_rows", "n_cols", "n_valid", "n_error", "n_written")


def run_jobs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the incoming lines into a new table, then count, flatten and route it.

    Returns each job's counters, with nulls for counters that do not apply to the job.
    """
    workspace_path = Workspace(spark).path
    table = workspace_path("table")
    args_by_job = {
        "import": [
            "--input",
            table_path(data_dir, "feed_lines"),
            "--format",
            "parquet",
            "--table",
            table,
        ],
        "count": ["--table", table, "--output", workspace_path("report")],
        "flatten": ["--input", table, "--output", workspace_path("flat")],
        "route": [
            "--input",
            table,
            "--info",
            workspace_path("info"),
            "--link",
            workspace_path("link"),
        ],
    }
    counter_dfs = []
    with SharedRecords(spark) as shared_records:
        for job_name, job_args in args_by_job.items():
            counters = asdict(
                run_job(
                    spark,
                    [job_name, "--column", ":".join(RECORD_COLUMN), *job_args],
                    shared_records,
                )
            )
            counter_exprs = (
                f"bigint({counters.get(name, 'NULL')}) AS {name}"
                for name in _COUNTER_COLUMNS
            )
            counter_dfs.append(
                spark.sql(f"SELECT '{job_name}' AS job, {', '.join(counter_exprs)}")
            )
    return reduce(DataFrame.unionByName, counter_dfs)


def run_jobs_on_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, count, flatten and route on bucketed copies of the four stored tables, and read them back.

    Only the import shuffles records. The copies remain in the session catalog under run-specific names.
    """
    workspace_path = Workspace(spark).path
    run_id = uuid.uuid4().hex
    source_dfs = {
        name: read_table(spark, data_dir, f"{name}_cells")
        for name in ("json", "flat", "info", "link")
    }
    lines_df = read_table(spark, data_dir, "feed_lines").selectExpr("line AS value")
    n_buckets = estimate_bucket_count(
        reduce(
            DataFrame.union,
            (writes_df.select("value") for writes_df in source_dfs.values()),
            lines_df,
        )
    )
    catalog_tables = {}
    for name, writes_df in source_dfs.items():
        table = BucketedCellTable.create(
            spark, f"{name}_{run_id}", n_buckets, workspace_path(name)
        )
        table.append(writes_df)
        catalog_tables[name] = CATALOG_PREFIX + table.name
    args_by_job = {
        "import": [
            "-i",
            table_path(data_dir, "feed_lines"),
            "--format",
            "parquet",
            "-t",
            catalog_tables["json"],
        ],
        "count": [
            "-t",
            catalog_tables["json"],
            "-o",
            workspace_path("report"),
            "-r",
            workspace_path("rejects/count"),
        ],
        "flatten": [
            "-i",
            catalog_tables["json"],
            "-o",
            catalog_tables["flat"],
            "-r",
            workspace_path("rejects/flatten"),
        ],
        "route": [
            "-i",
            catalog_tables["json"],
            "-o",
            catalog_tables["info"],
            "-l",
            catalog_tables["link"],
            "-r",
            workspace_path("rejects/route"),
        ],
    }
    # The import sorts each input split, so cap the split size at the bucket size.
    args_by_job["import"] += ["-D", f"spark.sql.files.maxPartitionBytes={BUCKET_BYTES}"]
    common_args = [
        "-D",
        f"spark.sql.shuffle.partitions={n_buckets}",
        "-c",
        ":".join(RECORD_COLUMN),
    ]
    with SharedRecords(spark) as shared_records:
        for job_name, job_args in args_by_job.items():
            run_job(spark, [job_name, *common_args, *job_args], shared_records)
    cells_df = union_with_table_name(
        {
            name: open_cell_table(spark, table).current()
            for name, table in catalog_tables.items()
        }
    )
    return hex_encode_keys(cells_df.drop("version"))
