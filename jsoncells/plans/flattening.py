"""Jobs that flatten a column of JSON records into one cell per field.

Each reads and parses its source once, regardless of the number of outputs. Cells are upserted by
cell key and all other cells are left unchanged, so an interrupted job can safely be rerun.
Jobs given the same ``SharedRecords`` share a single read and parse of a column.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.operators import flatten, records, versions
from jsoncells.operators.counts import compute_job_counters
from jsoncells.plans.outcome import RecordCounters, write_with_counters
from jsoncells.plans.sharing import SharedRecords
from jsoncells.sources import filesystem
from jsoncells.sources.progress import CompletionMarker
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import (
    CellTable,
    RoutedTables,
    open_cell_table,
    next_version,
)
from jsoncells.workspace import cached

log = logging.getLogger(__name__)


def validate_for_flattening(values: DataFrame) -> DataFrame:
    """Parse each ``value`` into ``row_key, fields, error``, keeping the raw value only for rejected rows."""
    parsed = records.parse_records(values.selectExpr("row_key", "value"))
    return records.nullify_valid_row_text(records.mark_unflattenable(parsed))


def flatten_table(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    target: str,
    rejects: str | None = None,
    shared: SharedRecords | None = None,
) -> RecordCounters:
    """Write each field of a column's current records as a cell of ``target``, in the same family.

    ``target`` may be the source table: the output cells are written last and are not flattened again.
    """
    source = shared.source(table) if shared else open_cell_table(spark, table)
    target_table = open_cell_table(spark, target)

    def write_cells(df: DataFrame) -> None:
        target_table.upsert(
            flatten.flatten_fields(records.filter_valid_rows(df), family)
        )

    validated = validate_for_flattening(
        target_table.lay_out(source.scan(family, qualifier))
    )
    return write_with_counters(
        "flatten",
        validated,
        rejects,
        _count_written_cells(_is_valid()),
        [write_cells],
        shared,
    )


def flatten_and_route(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    info: str,
    link: str,
    rejects: str | None = None,
    link_field: str = flatten.LINK,
    require_all_routes: bool = False,
    shared: SharedRecords | None = None,
) -> RecordCounters:
    """Flatten like ``flatten_table``, routing ``link_field`` to table ``link`` and all other fields to ``info``.

    With ``require_all_routes``, a record is valid only if it has fields for both tables. A record missing
    the link still has its info cells written, while a record with only the link is not written at all.

    If the job fails between the two writes, a rerun writes only ``link``, at the version used for ``info``,
    unless the source or one of the outputs has changed since. The counters cover the whole job.
    """
    source = shared.source(table) if shared else open_cell_table(spark, table)
    column_writes = source.column(family, qualifier)
    info_table = open_cell_table(spark, info)
    link_table = open_cell_table(spark, link)
    job_args = (
        sorted(column_writes.inputFiles()),
        family,
        qualifier,
        link_field,
        require_all_routes,
    )
    paths = [
        path
        for path in (source.path, info_table.path, link_table.path, rejects)
        if path
    ]
    info_marker = CompletionMarker(info_table, job_args, paths)
    resume_version = info_marker.version()
    resuming = resume_version is not None
    version = resume_version if resuming else next_version(info_table, link_table)
    if filesystem.qualify_path(spark, source.path) == filesystem.qualify_path(
        spark, info_table.path
    ):
        # The link write must not read the cells that the info write added to the source.
        column_writes = versions.filter_as_of(column_writes, version - 1)
    values = (link_table if resuming else info_table).lay_out(
        versions.get_current_values(column_writes)
    )
    if require_all_routes:
        parsed = records.mark_unflattenable(
            records.parse_records(values.drop("version"))
        )
        validated = records.nullify_valid_row_text(
            flatten.mark_missing_route(parsed, link_field)
        )
        should_write = _is_valid() | flatten.is_missing_only_link(link_field)
    else:
        validated, should_write = validate_for_flattening(values), _is_valid()

    def write_info(df: DataFrame) -> None:
        info_table.upsert(
            flatten.flatten_fields(df.where(should_write), family, without=link_field),
            version,
        )
        info_marker.set(version)

    def write_link(df: DataFrame) -> None:
        link_table.upsert(
            flatten.flatten_field(df.where(should_write), family, link_field), version
        )

    if resuming:
        # The rejects were published before the info table was written.
        return write_with_counters(
            "route",
            validated,
            None,
            _count_written_cells(should_write),
            [write_link],
            shared,
        )
    return write_with_counters(
        "route",
        validated,
        rejects,
        _count_written_cells(should_write),
        [write_info, write_link],
        shared,
    )


def write_routes(
    routed_cells: DataFrame,
    targets: Mapping[str, CellTable],
    version: int | None = None,
) -> None:
    """Upsert the cells of each ``route`` into its target table, sequentially and at the same version.

    The writes are not atomic across tables. Cache the input of ``routed_cells`` to avoid rereading it.
    """
    version = next_version(*targets.values()) if version is None else version
    for route, target in targets.items():
        target.upsert(routed_cells.where(F.col("route") == route), version)


def route_by_rules(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    rules: DataFrame,
    output_dir: str,
    rejects: str | None = None,
    default_route: str = flatten.INFO,
) -> RecordCounters:
    """Flatten records into one table per route under ``output_dir``, using ``qualifier, route`` rules."""

    def write_cells(df: DataFrame) -> None:
        cells = flatten.flatten_fields(records.filter_valid_rows(df), family)
        RoutedTables(spark, output_dir).upsert(
            flatten.route_by_rules(cells, rules, default_route)
        )

    validated = validate_for_flattening(
        open_cell_table(spark, table).scan(family, qualifier)
    )
    return write_with_counters(
        "route by rules",
        validated,
        rejects,
        _count_written_cells(_is_valid()),
        [write_cells],
    )


def list_rejects(
    spark: SparkSession, table: str, family: str, qualifier: str, rejects: str
) -> dict[str, RecordCounters]:
    """Dry-run the count, flatten and strict routing jobs, parsing the column only once.

    Publishes ``job, row_key, value, error`` for each row that a job would reject and returns each
    job's counters.
    """
    jobs = ("count", "flatten", "route_strict")
    parsed = records.parse_records(
        open_cell_table(spark, table).scan(family, qualifier)
    )
    count_validated = records.mark_uncountable(
        parsed.selectExpr("*", "error AS parse_error")
    )
    flatten_input = count_validated.selectExpr(
        "row_key", "value", "fields", "error AS count", "parse_error AS error"
    )
    flatten_validated = records.mark_unflattenable(flatten_input).selectExpr(
        "*", "error AS flatten"
    )
    job_errors = flatten.mark_missing_route(flatten_validated).selectExpr(
        "row_key",
        "CASE WHEN coalesce(count, error) IS NOT NULL THEN value END AS value",
        "count",
        "flatten",
        "error AS route_strict",
    )
    with cached(job_errors):
        validated = job_errors.unpivot(["row_key", "value"], list(jobs), "job", "error")
        rejected = validated.where("error IS NOT NULL").selectExpr(
            "job", "row_key", "value", "error"
        )
        Snapshots(spark, rejects).publish(rejected)
        totals = {
            job: counts
            for job, *counts in compute_job_counters(validated, "job").collect()
        }
    counters = {
        job: RecordCounters(*totals.get(job, (0, 0, 0, 0)), n_written=0) for job in jobs
    }
    log.info("dry run: %s", counters)
    return counters


def _is_valid() -> Column:
    return F.expr("error IS NULL")


def _count_written_cells(should_write: Column) -> Column:
    return F.sum(F.when(should_write, F.size("fields")))
