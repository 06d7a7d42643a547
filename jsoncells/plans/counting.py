"""The job that counts stored records by one of their fields."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators.counts import count_by_key
from jsoncells.operators.records import (
    extract_field,
    nullify_valid_row_text,
    filter_valid_rows,
)
from jsoncells.operators.versions import get_latest_by_key
from jsoncells.plans.outcome import RecordCounters, count_and_publish_rejects
from jsoncells.sources.tables import open_cell_table, spread
from jsoncells.sources.text_files import fail_if_exists, write_report
from jsoncells.workspace import cached, checkpoint


@dataclass(frozen=True)
class CountResult:
    """Job counters and ``key, n`` rows, which cannot be parsed back from the text report if keys contain tabs."""

    counts: DataFrame
    counters: RecordCounters


def count_by_field(
    spark: SparkSession,
    table: str,
    family: str,
    qualifier: str,
    report_dir: str,
    field: str = "author",
    rejects: str | None = None,
    single_file: bool = True,
) -> CountResult:
    """Count a column's current records by a string ``field`` and write a sorted report to a new directory.

    Rows without a string value for the field are rejected and excluded from the counts.
    """
    column_writes = open_cell_table(spark, table).column(family, qualifier)
    fail_if_exists(spark, report_dir)
    # Validate before resolving versions, so only keys and rejects are shuffled rather than full records.
    latest = get_latest_by_key(
        nullify_valid_row_text(extract_field(spread(column_writes), field)), ["row_key"]
    )
    with cached(
        latest.where("key IS NOT NULL OR value IS NOT NULL").drop("version")
    ) as validated:
        counts = checkpoint(count_by_key(filter_valid_rows(validated), "key"))
        counters = count_and_publish_rejects(
            "count", validated, rejects, counts.count()
        )
    write_report(counts, report_dir, single_file)
    return CountResult(counts, counters)
