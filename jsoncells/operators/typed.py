"""Parse records against a declared schema, without type coercion."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.functions.text import parse_utc_timestamp
from jsoncells.operators.records import parse_fields

# Converters from a marked JSON value (see ``json_text``) to each supported type; a type mismatch yields null.
_CONVERTERS_BY_TYPE = {
    "string": json_text.as_string,
    "bigint": json_text.as_long,
    "double": json_text.as_double,
    "boolean": json_text.as_boolean,
    "array<string>": json_text.as_string_array,
    "timestamp_ntz": lambda value_expr: parse_utc_timestamp(
        json_text.as_string(value_expr)
    ),
}


@dataclass(frozen=True)
class Field:
    """A top-level field and its type. The field may be missing or null unless it is ``required``."""

    name: str
    type: str
    required: bool = False

    def __post_init__(self):
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"{self.name!r} cannot name a column")
        if self.type not in _CONVERTERS_BY_TYPE:
            raise ValueError(
                f"{self.type!r} is not one of {', '.join(_CONVERTERS_BY_TYPE)}"
            )


POST_SCHEMA = (
    Field("id", "bigint"),
    Field("author", "string", required=True),
    Field("link", "string", required=True),
    Field("title", "string"),
    Field("score", "bigint"),
    Field("rating", "double"),
    Field("shared", "boolean"),
    Field("tags", "array<string>"),
    Field("posted", "timestamp_ntz"),
)


def parse_typed_fields(
    df: DataFrame, schema: Sequence[Field], text_col: str = "value"
) -> DataFrame:
    """Add one typed column per schema field, plus an ``error`` column.

    Parse errors take precedence; otherwise the first violation sets ``missing_field:NAME`` or ``wrong_type:NAME``.
    """
    column_names = [
        name.lower()
        for name in (*df.columns, "error", *(field.name for field in schema))
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"field names must differ from each other, from error and from {', '.join(df.columns)}"
        )
    parsed = parse_fields(
        df, {f"marked_{field.name}": field.name for field in schema}, text_col
    )
    typed = parsed.selectExpr(
        "*",
        *(
            f"{_CONVERTERS_BY_TYPE[f.type](f'marked_{f.name}')} AS `{f.name}`"
            for f in schema
        ),
    )
    checks = ["WHEN error IS NOT NULL THEN error"]
    for field in schema:
        name = field.name
        if field.required:
            checks.append(f"WHEN marked_{name} IS NULL THEN 'missing_field:{name}'")
        checks.append(
            f"WHEN marked_{name} IS NOT NULL AND `{name}` IS NULL THEN 'wrong_type:{name}'"
        )
    validated = typed.withColumn("error", F.expr(f"CASE {' '.join(checks)} END"))
    return validated.drop(*(f"marked_{field.name}" for field in schema))
