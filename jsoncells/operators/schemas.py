"""Schema discovery for schemaless records: field profiles, key sets, top values and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import salted_join
from jsoncells.operators.ranking import top_k_per_group
from jsoncells.operators.records import parse_records, filter_valid_rows
from jsoncells.operators.versions import get_latest_by_key
from jsoncells.workspace import checkpoint


def profile_fields(values: DataFrame) -> DataFrame:
    """Return the record count, share of records and JSON type counts for each top-level ``field``."""
    exploded = filter_valid_rows(parse_records(values)).selectExpr(
        "posexplode_outer(fields) AS (place, name, item)"
    )
    # Each record yields one row at position 0, or one null row if empty, so the same pass also counts records.
    field_counts = checkpoint(
        exploded.selectExpr(
            "place", "name", f"{json_text.json_type('item')} AS json_type"
        )
        .groupBy("name")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(coalesce(place, 0) = 0) AS n_first"),
            *(
                F.expr(f"count_if(json_type = '{json_type}') AS n_{json_type}")
                for json_type in json_text.JSON_TYPES
            ),
        )
    )
    fields = field_counts.where("name IS NOT NULL").withColumn(
        "total", field_counts.selectExpr("sum(n_first)").scalar()
    )
    return fields.selectExpr(
        f"{json_text.as_string('name')} AS field",
        "n_records",
        "n_records / total AS share",
        *(f"n_{json_type}" for json_type in json_text.JSON_TYPES),
    )


def get_current_key_sets(column_writes: DataFrame) -> DataFrame:
    """Return ``row_key`` and ``fields`` (the sorted top-level keys) for each row's current record."""
    key_sets = parse_records(column_writes).selectExpr(
        "row_key", "version", f"{json_text.field_names('fields')} AS fields"
    )
    return (
        get_latest_by_key(key_sets, ["row_key"])
        .where("fields IS NOT NULL")
        .drop("version")
    )


def count_key_sets(column_writes: DataFrame) -> DataFrame:
    """Return each distinct key set with its record count and its smallest row key as an example."""
    grouped = get_current_key_sets(column_writes).groupBy("fields")
    counts = grouped.agg(F.expr("min(row_key) AS example_key"), F.expr("count(*) AS n"))
    return counts.selectExpr("example_key", "fields", "n")


def schema_drift(deliveries: DataFrame) -> DataFrame:
    """Find the fields and types that appeared after a source's first day or disappeared before its last."""
    lines = (
        deliveries.where("source IS NOT NULL")
        .groupBy("source", "line")
        .agg(
            F.expr("date(min(fetched_at)) AS first_day"),
            F.expr("date(max(fetched_at)) AS last_day"),
        )
    )
    # An empty record yields a row with a null field, so it still counts toward its source's active date range.
    exploded = filter_valid_rows(parse_records(lines, "line")).selectExpr(
        "source", "first_day", "last_day", "explode_outer(fields) AS (name, item)"
    )
    field_dates = checkpoint(
        exploded.groupBy(
            "source", "name", F.expr(f"{json_text.json_type('item')} AS json_type")
        ).agg(
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr("count(*) AS n"),
        )
    )
    source_dates = field_dates.groupBy("source").agg(
        F.expr("min(first_day) AS began"), F.expr("max(last_day) AS ended")
    )
    return (
        salted_join(field_dates.where("name IS NOT NULL"), source_dates, ["source"])
        .selectExpr(
            "source",
            f"{json_text.as_string('name')} AS field",
            "json_type",
            "first_day",
            "last_day",
            "n",
            "began < first_day AS appeared",
            "ended > last_day AS vanished",
        )
        .where("appeared OR vanished")
    )


def top_values_per_field(cells: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent values per qualifier, with the qualifier's total cell count."""
    counts = count_by_key(cells, "qualifier", "value")
    totals = counts.groupBy("qualifier").agg(F.expr("sum(n) AS n_cells"))
    top_values = top_k_per_group(counts, ["qualifier"], [F.desc("n"), "value"], k)
    return top_values.join(totals, "qualifier").selectExpr(
        "qualifier", "position", "value", "n", "n_cells"
    )
