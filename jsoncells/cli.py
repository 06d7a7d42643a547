"""Command-line entry point for the batch jobs: ``python -m jsoncells JOB OPTIONS``."""

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from jsoncells.plans import counting, exporting, flattening, importing
from jsoncells.plans.sharing import SharedRecords
from jsoncells.queries import catalog
from jsoncells.sources.tables import CATALOG_PREFIX, BucketedCellTable, open_cell_table
from jsoncells.sources.text_files import read_lines, fail_if_exists
from jsoncells.workspace import session_settings

log = logging.getLogger("jsoncells")


class UsageError(ValueError):
    """Raised for an unknown job or invalid arguments, before any data is read or written."""


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str):
        raise UsageError(f"{message}\n{self.format_usage()}")


def run_job(
    spark: SparkSession,
    argv: Sequence[str],
    shared_records: SharedRecords | None = None,
) -> Any:
    """Run the job named by the first argument and return its counters.

    Raises if the job fails; invalid rows never fail a job. ``-D`` settings apply only while the job runs.
    Flatten and route jobs given the same ``shared_records`` read and parse each column only once.
    """
    options = _build_parser().parse_args(argv)
    options.shared = shared_records
    with session_settings(spark, dict(options.settings)):
        return options.run(spark, options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its counters as JSON. Return 0 on success, 1 on failure or 2 on a usage error."""
    try:
        options = _build_parser().parse_args(argv)
    except UsageError as error:
        print(error, file=sys.stderr)
        return 2
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.DEBUG if options.debug else logging.INFO)
    spark = (
        SparkSession.builder.appName(f"jsoncells {options.job}")
        .config(map=dict(options.settings))
        .getOrCreate()
    )
    if options.debug:
        spark.sparkContext.setLogLevel("INFO")
    try:
        result = options.run(spark, options)
    except Exception as error:
        log.error("%s failed: %s", options.job, error, exc_info=options.debug)
        return 1
    print(json.dumps(result, default=dataclasses.asdict))
    return 0


def _run_create(spark: SparkSession, options: argparse.Namespace):
    table = BucketedCellTable.create(
        spark, options.table.removeprefix(CATALOG_PREFIX), options.buckets
    )
    return {"table": CATALOG_PREFIX + table.name, "location": table.path}


def _run_import(spark: SparkSession, options: argparse.Namespace):
    if options.format == "parquet":
        lines_df = spark.read.parquet(options.input).selectExpr("line").dropna()
    else:
        lines_df = read_lines(spark, options.input)
    return importing.import_lines(
        lines_df, options.table, *options.column, options.only_new
    )


def _run_count(spark: SparkSession, options: argparse.Namespace):
    return counting.count_by_field(
        spark,
        options.table,
        *options.column,
        options.output,
        options.field,
        options.rejects,
        not options.sharded,
    ).counters


def _run_flatten(spark: SparkSession, options: argparse.Namespace):
    return flattening.flatten_table(
        spark,
        options.input,
        *options.column,
        options.output,
        options.rejects,
        options.shared,
    )


def _run_route(spark: SparkSession, options: argparse.Namespace):
    targets = (options.info, options.link)
    return flattening.flatten_and_route(
        spark,
        options.input,
        *options.column,
        *targets,
        options.rejects,
        options.field,
        options.strict,
        options.shared,
    )


def _run_split(spark: SparkSession, options: argparse.Namespace):
    range_stats_df = exporting.split_by_key_range(
        spark, options.table, options.output, options.cuts
    )
    return [
        row.asDict()
        for row in range_stats_df.drop("first_key", "last_key")
        .orderBy("range_id")
        .collect()
    ]


def _run_compact(spark: SparkSession, options: argparse.Namespace):
    return {"superseded": open_cell_table(spark, options.table).compact()}


def _run_query(spark: SparkSession, options: argparse.Namespace):
    fail_if_exists(spark, options.output)
    catalog()[options.name](spark, options.data).write.parquet(options.output)
    return {"n_written": spark.read.parquet(options.output).count()}


def _parse_column_arg(text: str) -> tuple[str, str]:
    family, _, qualifier = text.partition(":")
    if not family or not qualifier:
        raise argparse.ArgumentTypeError(f"expected family:qualifier, got {text!r}")
    return family, qualifier


def _parse_setting_arg(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="jsoncells",
        description="Import, count, flatten and route line-delimited JSON.",
    )
    parser.set_defaults(shared=None)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler, summary: str, column: bool = True, rejects: bool = True
    ):
        job = subparsers.add_parser(name, help=summary, description=summary)
        job.set_defaults(run=handler)
        job.add_argument("-d", "--debug", action="store_true", help="log in detail")
        job.add_argument(
            "-D",
            dest="settings",
            action="append",
            default=[],
            type=_parse_setting_arg,
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        if column:
            job.add_argument(
                "-c",
                "--column",
                required=True,
                type=_parse_column_arg,
                metavar="FAMILY:QUALIFIER",
            )
        if rejects:
            job.add_argument("-r", "--rejects", help="folder for the rejected rows")
        return job

    job = add_job(
        "create",
        _run_create,
        "add a bucketed table to the catalog",
        column=False,
        rejects=False,
    )
    job.add_argument(
        "-t",
        "--table",
        required=True,
        help="its name; other jobs take it as table:NAME",
    )
    job.add_argument(
        "--buckets",
        required=True,
        type=int,
        help="how many parts to split it into by row key",
    )

    job = add_job(
        "import", _run_import, "store lines under the hash of their text", rejects=False
    )
    job.add_argument("-i", "--input", required=True, help="file or folder to read")
    job.add_argument("-t", "--table", required=True, help="table to write")
    job.add_argument(
        "--format",
        choices=("text", "parquet"),
        default="text",
        help="Parquet needs a line column",
    )
    job.add_argument(
        "--only-new",
        action="store_true",
        help="leave lines that were stored before as they are now",
    )

    job = add_job("count", _run_count, "count records by a field into a sorted report")
    job.add_argument("-t", "--table", required=True, help="table to read")
    job.add_argument("-o", "--output", required=True, help="new folder for the report")
    job.add_argument("-f", "--field", default="author", help="field to count by")
    job.add_argument(
        "--sharded", action="store_true", help="write many files in one total order"
    )

    job = add_job("flatten", _run_flatten, "write one cell per field of each record")
    job.add_argument("-i", "--input", required=True, help="table to read")
    job.add_argument(
        "-o", "--output", required=True, help="table to write; may be the input"
    )

    job = add_job(
        "route",
        _run_route,
        "flatten the link into one table and all other fields into another",
    )
    job.add_argument("-i", "--input", required=True, help="table to read")
    job.add_argument("-o", "--info", required=True, help="table for the other fields")
    job.add_argument("-l", "--link", required=True, help="table for the link")
    job.add_argument("-f", "--field", default="link", help="field that holds the link")
    job.add_argument(
        "--strict",
        action="store_true",
        help="count only records that fill both tables as valid",
    )

    job = add_job(
        "split",
        _run_split,
        "export a table as equal-width key ranges",
        column=False,
        rejects=False,
    )
    job.add_argument("-t", "--table", required=True, help="table to read")
    job.add_argument("-o", "--output", required=True, help="new folder for the ranges")
    job.add_argument(
        "--cuts", type=int, default=9, help="one less than the number of ranges"
    )

    job = add_job(
        "compact",
        _run_compact,
        "rewrite a table without its old versions",
        column=False,
        rejects=False,
    )
    job.add_argument("-t", "--table", required=True, help="table to rewrite")

    job = add_job(
        "query",
        _run_query,
        "run a ready-made query on a data set",
        column=False,
        rejects=False,
    )
    job.add_argument(
        "name", choices=catalog(), metavar="NAME", help="one of the queries below"
    )
    job.add_argument("--data", required=True, help="folder with the data set's tables")
    job.add_argument("-o", "--output", required=True, help="new folder for the result")
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name:28}{query.__doc__.splitlines()[0]}" for name, query in catalog().items()
    )
    return parser
