"""Jobs that ingest external data into tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jsoncells.operators import puts as put_rules
from jsoncells.operators.keys import LINE_KEY_EXPR, dedup_by_content, to_column_cells
from jsoncells.operators.records import nullify_valid_row_text, filter_valid_rows
from jsoncells.operators.typed import POST_SCHEMA, Field, parse_typed_fields
from jsoncells.operators.versions import validate_column, get_latest_by_key
from jsoncells.plans.outcome import (
    ImportCounters,
    RecordCounters,
    count_and_publish_rejects,
)
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import BucketedCellTable, KeyedTable, open_cell_table
from jsoncells.sources.text_files import read_lines
from jsoncells.workspace import cached

log = logging.getLogger(__name__)

NATURAL_KEY = ("author", "link")
DELIVERY_ORDER = ("fetched_at", "file_name", "byte_offset")


def import_files(
    spark: SparkSession, path: str, table: str, family: str, qualifier: str
) -> ImportCounters:
    """Run ``import_lines`` on a text file or a directory of text files."""
    return import_lines(read_lines(spark, path), table, family, qualifier)


def import_lines(
    lines: DataFrame,
    table: str,
    family: str,
    qualifier: str,
    only_new: bool = False,
    version: int | None = None,
) -> ImportCounters:
    """Upsert each distinct ``line``, unparsed, into one column of a table, keyed by its content hash.

    Duplicate and already stored lines map to the same cell, so the import is idempotent. Reimporting a
    line also reverts any update or deletion of its cell, unless ``only_new`` is set.
    """
    validate_column(family, qualifier)
    target = open_cell_table(lines.sparkSession, table)
    observation = Observation()
    deduped = dedup_by_content(
        lines, partition_by_key=only_new or isinstance(target, BucketedCellTable)
    )
    if only_new and target.exists():
        existing_keys = (
            target.column(family, qualifier)
            .selectExpr("row_key", "false AS wanted")
            .distinct()
        )
        deduped = deduped.join(existing_keys, "row_key", "left").fillna(
            {"wanted": True}
        )
    else:
        deduped = deduped.selectExpr("*", "true AS wanted")
    # Observe the metrics in the write stage, where Spark counts a retried task only once.
    observed = target.lay_out(deduped).observe(
        observation,
        F.expr("coalesce(sum(n_lines), 0) AS n_lines"),
        F.expr("count_if(wanted) AS n_written"),
    )
    target.upsert(to_column_cells(observed.where("wanted"), family, qualifier), version)
    counters = ImportCounters(**observation.get)
    log.info("import: %s", counters)
    return counters


def natural_key_table(
    spark: SparkSession, path: str, key_cols: Sequence[str] = NATURAL_KEY
) -> KeyedTable:
    """Open the target table of ``import_by_natural_key``, which resolves each key to its latest delivery."""
    schema = (
        f"{', '.join(f'{name} string' for name in key_cols)}, line string, fetched_at timestamp_ntz,"
        " file_name string, byte_offset bigint, n_variants bigint"
    )
    return KeyedTable(
        spark, path, schema, key_cols, order=(*DELIVERY_ORDER, "n_variants")
    )


def import_by_natural_key(
    deliveries: DataFrame,
    table: str,
    rejects: str | None = None,
    key_cols: Sequence[str] = NATURAL_KEY,
) -> RecordCounters:
    """Upsert lines by a natural key of string fields, so that a redelivered record replaces the previous one.

    ``n_variants`` is the number of distinct lines with that key in the import that supplied the latest record.
    """
    lines = deliveries.selectExpr(LINE_KEY_EXPR, "line AS value", *DELIVERY_ORDER)
    schema = [Field(name, "string", required=True) for name in key_cols]
    with cached(
        parse_typed_fields(
            get_latest_by_key(lines, ["row_key"], DELIVERY_ORDER), schema
        )
    ) as validated:
        n_keys = F.expr(f"count(DISTINCT {', '.join(key_cols)})")
        counters = count_and_publish_rejects(
            "import by natural key", validated, rejects, n_keys
        )
        latest_expr = F.expr(
            f"max(struct({', '.join(DELIVERY_ORDER)}, value AS line)) AS last"
        )
        latest = (
            filter_valid_rows(validated)
            .groupBy(*key_cols)
            .agg(latest_expr, F.expr("count(*) AS n_variants"))
        )
        target = natural_key_table(deliveries.sparkSession, table, key_cols)
        target.append(latest.selectExpr(*key_cols, "last.*", "n_variants"))
    return counters


def load_typed_records(
    lines: DataFrame,
    table: str,
    rejects: str | None = None,
    schema: Sequence[Field] = POST_SCHEMA,
) -> RecordCounters:
    """Publish the distinct lines that conform to ``schema`` as a snapshot with one typed column per field."""
    deduped = dedup_by_content(lines).drop("n_lines")
    with cached(
        nullify_valid_row_text(parse_typed_fields(deduped, schema))
    ) as validated:
        counters = count_and_publish_rejects(
            "typed load", validated, rejects, F.expr("count_if(error IS NULL)")
        )
        Snapshots(lines.sparkSession, table).publish(
            filter_valid_rows(validated).drop("value", "error")
        )
    return counters


def apply_puts(puts: DataFrame, table: str, quarantine_dir: str) -> None:
    """Upsert a batch of cell writes into a table and quarantine the invalid ones with their rejection reason."""
    spark = puts.sparkSession
    Snapshots(spark, quarantine_dir).publish(put_rules.get_invalid_puts(puts))
    open_cell_table(spark, table).upsert(put_rules.get_latest_puts(puts))
