"""Parse and validate JSON records.

A record is exactly one standard JSON object; for duplicate keys the last value is kept. Invalid input
never fails a job: its row gets an error code in the ``error`` column, which is null for valid rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from jsoncells.functions import json_text
from jsoncells.operators.versions import get_latest_by_key


def parse_records(df: DataFrame, json_col: str = "value") -> DataFrame:
    """Add ``fields``, a map of all marked keys and values (see ``json_text.STRING_MARKER``), and ``error``.

    The error codes are ``malformed`` and, for arrays and scalars, ``not_object``.
    """
    # A map from ``from_json`` keeps duplicate keys; only records that have any incur the cost of the sort.
    has_duplicate_keys = "size(array_distinct(map_keys(_record))) < size(_record)"
    deduplicated = _deduplicate_map_keys("coalesce(_members, map_entries(_record))")
    fields = (
        f"if(_members IS NOT NULL OR {has_duplicate_keys}, {deduplicated}, _record)"
    )
    return _parse(df, json_col, json_text.ALL_FIELDS_SCHEMA, {"fields": F.expr(fields)})


def parse_fields(
    df: DataFrame, columns: Mapping[str, str], json_col: str = "value"
) -> DataFrame:
    """Add a column with the marked value of each requested field, and ``error`` as in ``parse_records``.

    ``columns`` maps column names to field names. The other fields are validated but not decoded.
    Missing fields and JSON nulls both produce null.
    """
    output_exprs = {column: _get_field(name) for column, name in columns.items()}
    return _parse(
        df, json_col, json_text.build_fields_schema(columns.values()), output_exprs
    )


def extract_string_fields(
    df: DataFrame, names: Sequence[str], json_col: str = "value"
) -> DataFrame:
    """Keep the records in which all the named fields are strings, and add those fields as columns."""
    parsed = parse_fields(df, {name: name for name in names}, json_col)
    return filter_and_decode_strings(parsed.drop("error"), names)


def filter_and_decode_strings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the rows where all the marked columns in ``names`` hold strings, and decode those columns."""
    filtered = df.where(" AND ".join(json_text.is_string(name) for name in names))
    return filtered.withColumns(
        {name: F.expr(json_text.as_string(name)) for name in names}
    )


def get_current_fields(writes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return ``row_key``, ``version`` and the marked fields of each row's current record, given a column's writes.

    Fields are extracted before versions are resolved, so the full records are not shuffled.
    """
    return get_latest_by_key(
        parse_fields(writes, columns).selectExpr("row_key", "version", *columns),
        ["row_key"],
    )


def get_current_string_fields(writes: DataFrame, names: Sequence[str]) -> DataFrame:
    """Like ``get_current_fields``, but decoded and limited to rows where all the named fields are strings."""
    return filter_and_decode_strings(
        get_current_fields(writes, {name: name for name in names}), names
    )


def extract_field(
    df: DataFrame, field: str = "author", json_col: str = "value"
) -> DataFrame:
    """Add ``key``, the string value of each record's ``field``, and ``error``.

    The error codes are those of ``parse_records``, plus ``missing_field``, ``null_value`` and
    ``wrong_type``.
    """
    # Only the few records without a value are reparsed, to distinguish a missing field from a null one.
    has_key = F.coalesce(
        F.array_contains("_members.key", json_text.STRING_MARKER + field),
        F.array_contains(F.json_object_keys(json_col), field),
    )
    output_exprs = {
        "key": _get_field(field),
        "_present": F.col("_record")[json_text.STRING_MARKER + field].isNotNull()
        | has_key,
    }
    return _validate_key(
        _parse(df, json_col, json_text.build_fields_schema([field]), output_exprs),
        F.col("_present"),
    ).drop("_present")


def mark_uncountable(parsed: DataFrame, field: str = "author") -> DataFrame:
    """Like ``extract_field``, for records already parsed by ``parse_records``."""
    map_key = json_text.STRING_MARKER + field
    return _validate_key(
        parsed.withColumn("key", F.col("fields")[map_key]),
        F.map_contains_key("fields", map_key),
    )


def mark_unflattenable(parsed: DataFrame) -> DataFrame:
    """Set ``error`` for records that cannot be stored as cells: ``empty_object`` or a top-level ``null_value``."""
    error = f"""CASE
        WHEN error IS NOT NULL THEN error
        WHEN size(fields) = 0 THEN 'empty_object'
        WHEN {json_text.has_null("fields")} THEN 'null_value' END"""
    return parsed.withColumn("error", F.expr(error))


def drop_null_fields(parsed: DataFrame) -> DataFrame:
    """Remove the top-level null fields from each record."""
    return parsed.withColumn(
        "fields", F.expr("map_filter(fields, (name, item) -> item IS NOT NULL)")
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows without an error. A single invalid value excludes its whole row."""
    return validated.where("error IS NULL")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return ``row_key, value, error`` for the rows that failed validation."""
    return validated.where("error IS NOT NULL").selectExpr("row_key", "value", "error")


def nullify_valid_row_text(validated: DataFrame) -> DataFrame:
    """Set the raw ``value`` of valid rows to null to reduce cache and shuffle size."""
    return validated.withColumn(
        "value", F.expr("CASE WHEN error IS NOT NULL THEN value END")
    )


def _validate_key(df: DataFrame, is_present: Column) -> DataFrame:
    error = (
        F.when(
            F.expr(f"error IS NOT NULL OR {json_text.is_string('key')}"), F.col("error")
        )
        .when(F.expr("key IS NOT NULL"), "wrong_type")
        .when(is_present, "null_value")
        .otherwise("missing_field")
    )
    return df.withColumns({"key": F.expr(json_text.as_string("key")), "error": error})


def _get_field(name: str) -> Column:
    map_key = json_text.STRING_MARKER + name
    last_match = F.try_element_at(
        F.filter("_members", lambda member: member["key"] == map_key), F.lit(-1)
    )
    return F.coalesce(F.col("_record")[map_key], last_match["value"])


def _parse(
    df: DataFrame, json_col: str, schema: DataType, output_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add ``error`` and the ``output_exprs``, which read ``_record`` or, after a fallback parse, ``_members``."""
    is_non_object = json_text.is_valid_non_object("_other")
    is_valid = f"if(_record IS NOT NULL OR {is_non_object}, true, {json_text.is_valid_long_json(json_col)}) AS _valid"
    parsed = (
        df.withColumns(
            {
                "_object": json_text.parse_object(json_col, schema),
                "_other": json_text.parse_non_object(json_col),
            }
        )
        .selectExpr(
            "* EXCEPT (_object)",
            f"{json_text.unwrap_parsed_object('_object')} AS _record",
        )
        .selectExpr("* EXCEPT (_other)", is_valid)
        .selectExpr(
            "*",
            f"CASE WHEN _record IS NULL AND _valid THEN {json_text.members(json_col)} END AS _members",
        )
    )
    error = F.expr("""CASE
        WHEN _record IS NOT NULL OR _members IS NOT NULL THEN NULL
        WHEN _valid THEN 'not_object'
        ELSE 'malformed' END AS error""")
    # Predicate pushdown through a projection would duplicate the parse in the filter; a generator blocks that.
    outputs = F.inline_outer(
        F.array(
            F.struct(*(expr.alias(name) for name, expr in output_exprs.items()), error)
        )
    )
    return parsed.select(
        *(name for name in df.columns if name not in output_exprs), outputs
    )


def _deduplicate_map_keys(members: str) -> str:
    entries = f"sort_array(transform({members}, (e, i) -> struct(e.key, i, e.value)))"
    keep_last = "(e, next) -> if(e.key <=> next.key, NULL, struct(e.key, e.value))"
    return f"map_from_entries(array_compact(zip_with({entries}, slice({entries}, 2, {2**30}), {keep_last})))"
