"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as ``text``, with invalid UTF-8 replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def split_words(text: Column) -> Column:
    """Split text on whitespace into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often or where ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator expression, so downstream filters reuse the result instead of recomputing it."""
    return F.explode(F.array(value))


def wrap_original_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and nest the full input row in an ``original`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("original"), *columns)
