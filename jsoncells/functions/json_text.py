"""Strict JSON parsing with Spark's built-in expressions.

``from_json`` ignores trailing content after the first value and, when reading values as strings, cannot
distinguish ``7`` from ``"7"``. One preprocessing step fixes both in a single parse: a space is inserted
after every unescaped quote. After a closing quote it is insignificant whitespace; after an opening quote
it *marks* the string. As a result:

* a decoded value is a JSON string if and only if it starts with a space, and the first character of
  any other value identifies its type;
* the input cannot contain an unmarked key, so an unmarked terminator appended to it is reached only
  if the input was exactly one value.

Functions that take a ``marked`` argument convert these marked values to regular ones.

Spark's parser can skip JSON of any depth and read strings of any length, but it cannot return a value
nested 1,000 levels deep or read a 50,000-character key. The rare long input that it rejects therefore
goes through a fallback, ``is_valid_long_json`` and ``members``, which avoids both limits.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING_MARKER = " "
JSON_TYPES = ("string", "number", "boolean", "null", "array", "object")
ALL_FIELDS_SCHEMA = MapType(StringType(), StringType())

_TERMINATOR = '{"end":""}'
_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "damage",
}
_PARSER_OPTIONS_SQL = f"map({', '.join(map(repr, chain(*_STRICT_OPTIONS.items())))}, 'maxNestingDepth', '{_UNLIMITED}')"
# Input shorter than this cannot hit any of Spark's parser limits.
_WITHIN_LIMITS_BYTES = 1000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_ARRAY_PATTERN = rf'\[(?:{_STRING_PATTERN}|[^"\[\]{{]++)*+\]'
# Matches a string, an unsigned number or a run of other characters in compact JSON.
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[0-9.]++(?:E-?[0-9]++)?|[^"0-9.]++'


def mark_strings(text: str) -> str:
    """Mark every key and string. The result is valid JSON if and only if the input is."""
    all_quotes_marked = f"""replace({text}, '"', '"{STRING_MARKER}')"""
    return rf"""if(contains({text}, r'\"'), replace({all_quotes_marked}, r'\"{STRING_MARKER}', r'\"'), {all_quotes_marked})"""


def build_fields_schema(names: Iterable[str]) -> StructType:
    """Build a ``parse_object`` schema that decodes the named fields and only validates the rest."""
    keys = [STRING_MARKER + name for name in dict.fromkeys(names)] + ["end"]
    return StructType([StructField(key, StringType()) for key in keys])


def parse_object(text: str, schema: DataType) -> Column:
    """Parse text that starts like a JSON object. Pass the result to ``unwrap_parsed_object``."""
    return _parse_with_envelope(
        text, schema, only_if=f"{_first_non_whitespace_char(text)} = '{{'"
    )


def unwrap_parsed_object(parsed: str) -> str:
    """Return the object with marked keys and values, or null unless the input was exactly one object."""
    is_single_object = (
        f"{_is_clean_parse(parsed)} AND get({parsed}.items, 1)['end'] IS NOT NULL"
    )
    return f"CASE WHEN {is_single_object} THEN get({parsed}.items, 0) END"


def parse_non_object(text: str) -> Column:
    """Parse text that starts like an array or scalar. Validate the result with ``is_valid_non_object``."""
    start_chars = tuple('["-0123456789tfn')
    return _parse_with_envelope(
        text,
        StringType(),
        only_if=f"{_first_non_whitespace_char(text)} IN {start_chars}",
    )


def is_valid_non_object(parsed: str) -> str:
    """Check whether the input was exactly one array or scalar."""
    return f"({_is_clean_parse(parsed)} AND get({parsed}.items, 1) = '{_TERMINATOR}')"


def is_valid_long_json(text: str) -> str:
    """Check whether text long enough to hit a parser limit is exactly one JSON value; never true for shorter text.

    Every key is moved into a value position, and the parser skips the content without decoding it. Only
    a single value is valid both inside an array and as the value of a key.
    """
    next_key_pattern = (
        rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'
    )
    keys_as_values = (
        f"""regexp_replace({mark_strings(text)}, r'{next_key_pattern}', '$1"":$2,""')"""
    )
    envelope = (
        f"""format_string('{{"a":[%1$s],"b":%1$s,"end":""}}', {keys_as_values})"""
    )
    is_valid = f"from_json({envelope}, '`end` string, damage string', {_PARSER_OPTIONS_SQL}) <=> struct('', string(NULL))"
    should_parse = f"octet_length({text}) >= {_WITHIN_LIMITS_BYTES} AND NOT {_has_bad_unicode_escape(text)}"
    return f"CASE WHEN {should_parse} THEN {is_valid} END"


def members(text: str) -> str:
    """Return the marked ``key, value`` pairs of already validated JSON in order, or null for a non-object."""
    pair = "named_struct('key', parts[2 * n], 'value', item)"
    pairs = f"transform(filter(parts, (part, n) -> n % 2 = 1), (item, n) -> {pair})"
    return f"CASE WHEN {_first_non_whitespace_char(text)} = '{{' THEN {_let('parts', _split_container(mark_strings(text)), pairs)} END"


def has_nested_member(text: str) -> str:
    """Check whether any member of a raw JSON record satisfies ``is_nested``. Much cheaper than parsing it."""
    return rf"""({text} NOT RLIKE r'^\s*+\{{(?:{_STRING_PATTERN}|[^"\[{{]++|{_FLAT_ARRAY_PATTERN})*+$')"""


def is_nested(marked: str) -> str:
    """Check whether the value is an object, or an array that contains an array or object."""
    is_nested_array = f"{marked} NOT RLIKE r'^{_FLAT_ARRAY_PATTERN}'"
    return f"CASE left({marked}, 1) WHEN '{{' THEN true WHEN '[' THEN {is_nested_array} ELSE false END"


def has_null(fields: str) -> str:
    """Check whether a parsed object has a top-level null value."""
    # Marked values are never empty, and with no match array_contains returns null only if the array has a null.
    return f"(array_contains(map_values({fields}), '') IS NULL)"


def field_names(fields: str) -> str:
    """Return the decoded keys of a parsed object, sorted in UTF-8 byte order."""
    return f"transform(sort_array(map_keys({fields})), name -> substr(name, 2))"


def json_type(marked: str) -> str:
    """Return the value's type as one of ``JSON_TYPES``."""
    return f"""CASE coalesce(left({marked}, 1), 'n')
        WHEN '{STRING_MARKER}' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def is_string(marked: str) -> str:
    """Check whether the value is a JSON string; false for null."""
    return f"(startswith({marked}, '{STRING_MARKER}') IS TRUE)"


def as_string(marked: str) -> str:
    """Return the decoded key or string, or null for any other type."""
    return f"CASE WHEN {is_string(marked)} THEN substr({marked}, 2) END"


def as_long(marked: str) -> str:
    """Cast a number with no fraction or exponent to bigint; null on overflow or for any other value."""
    return (
        f"CASE WHEN {marked} RLIKE '^-?[0-9]+$' THEN try_cast({marked} AS bigint) END"
    )


def as_double(marked: str) -> str:
    """Cast a number to a finite double; null on overflow or for any other type."""
    number = f"try_cast({marked} AS double)"
    return f"CASE WHEN NOT {is_string(marked)} AND abs({number}) < double('inf') THEN {number} END"


def as_boolean(marked: str) -> str:
    """Return the value of a JSON boolean, or null for any other type."""
    return f"CASE {marked} WHEN 'true' THEN true WHEN 'false' THEN false END"


def array_elements(marked: str) -> str:
    """Return the marked elements of an array, or null for any other type."""
    return f"CASE WHEN startswith({marked}, '[') THEN coalesce({flat_array_elements(marked)}, {_split_container(marked)}) END"


def flat_array_elements(marked: str) -> str:
    """Like ``array_elements``, for a value known to be an array. May return null if the array is nested."""
    return f"from_json({marked}, 'array<string>', {_PARSER_OPTIONS_SQL})"


def as_string_array(marked: str) -> str:
    """Decode an array that contains only strings; null for any other value."""
    decoded = f"transform(if(startswith({marked}, '['), {flat_array_elements(marked)}, NULL), item -> {as_string('item')})"
    return f"get(filter(array({decoded}), items -> forall(items, item -> item IS NOT NULL)), 0)"


def to_cell_text(marked: str) -> str:
    """Serialize the value for storage in a flattened cell.

    Strings are decoded and unquoted, integers keep their digits, other numbers use the shortest decimal
    representation of their double value, and arrays and objects become compact JSON in source order.
    """
    compact_json = rf"""regexp_replace({marked}, r'(?<!\\)"{STRING_MARKER}', '"')"""
    # Only a number that overflows a double starts with a quote. Most values avoid the regex branches.
    return rf"""CASE
        WHEN {is_string(marked)} THEN substr({marked}, 2)
        WHEN startswith({marked}, '"') THEN btrim({marked}, '"')
        WHEN NOT contains({marked}, 'E') AND NOT contains({marked}, '\\') THEN replace({marked}, '"{STRING_MARKER}', '"')
        WHEN {marked} RLIKE r'\\uD|[0-9]E' THEN {_normalize_json_output(compact_json)}
        ELSE {compact_json} END"""


def _first_non_whitespace_char(text: str) -> str:
    return rf"left(trim(LEADING ' \t\r\n' FROM {text}), 1)"


def _parse_with_envelope(text: str, item_type: DataType, only_if: str) -> Column:
    envelope = f"""concat('{{"items":[', {mark_strings(text)}, ',{_TERMINATOR}]}}')"""
    schema = StructType().add("items", ArrayType(item_type)).add("damage", StringType())
    should_parse = f"{only_if} AND NOT {_has_bad_unicode_escape(text)}"
    return F.from_json(
        F.expr(f"CASE WHEN {should_parse} THEN {envelope} END"), schema, _STRICT_OPTIONS
    )


def _has_bad_unicode_escape(text: str) -> str:
    """Detect invalid escapes, as Spark accepts some non-Latin letters as hex digits. Cheaper checks run first."""
    bad_escape = r"\\u(?!\p{XDigit}{4})"
    return rf"(contains({text}, r'\u') AND {text} RLIKE r'{bad_escape}' AND {text} RLIKE r'(?<!\\)(?:\\\\)*+{bad_escape}')"


def _is_clean_parse(parsed: str) -> str:
    return f"{parsed}.damage IS NULL AND size({parsed}.items) = 2"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _split_container(marked: str) -> str:
    """Split a valid array or object of any depth into its marked elements, or alternating keys and values.

    The parser decodes all keys and scalars as one flat list; bracket depth determines where each part ends.
    """
    tokens = rf"""regexp_extract_all({marked}, r'{_STRING_PATTERN}|[\w.+-]++|\S', 0)"""
    joined_scalars = "array_join(transform(tokens, token -> if(contains('[]{},:', token), 'null', token)), ',')"
    bounds = """aggregate(tokens, named_struct('n', 0, 'depth', 0, 'bounds', array(0)), (seen, token) -> named_struct(
        'n', seen.n + 1,
        'depth', seen.depth + int(token IN ('[', '{')) - int(token IN (']', '}')),
        'bounds', if(seen.n > 1 AND seen.depth = 1 AND contains(',:]}', token),
            seen.bounds || array(seen.n), seen.bounds))).bounds"""
    serialized_token = """if(startswith(tokens[n], '"'), btrim(to_json(array(plain[n])), '[]'), coalesce(plain[n], tokens[n]))"""
    parts = f"""transform(slice(bounds, 2, size(bounds)), (bound, part) -> if(
        bound = bounds[part] + 2,
        plain[bound - 1],
        array_join(transform(sequence(bounds[part] + 1, bound - 1), n -> {serialized_token}), '')))"""
    return _let(
        "tokens",
        tokens,
        _let(
            "plain",
            flat_array_elements(f"concat('[', {joined_scalars}, ']')"),
            _let("bounds", bounds, parts),
        ),
    )


def _normalize_json_output(compact_json: str) -> str:
    """Fix two quirks of Spark's JSON writer: escaped emoji, and extra or incorrect digits before Java 19."""
    reserialized_string = "to_json(from_json(concat('[', token, ']'), 'array<string>'))"
    # Spark's bundled Jackson implements the exact Java 19 algorithm, which always writes at least two digits.
    shortest_decimal = "reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', double(token), true)"
    one_digit = "format_string('%.0E', double(token))"
    return rf"""array_join(transform(regexp_extract_all({compact_json}, r'{_TOKEN_PATTERN}', 0), token -> CASE
        WHEN startswith(token, '"') THEN if(contains(token, r'\uD'), btrim({reserialized_string}, '[]'), token)
        WHEN NOT contains(token, 'E') THEN token
        WHEN double({one_digit}) = double(token) THEN regexp_replace({one_digit}, r'E\+?(-?)0*', '.0E$1')
        ELSE {shortest_decimal} END), '')"""
