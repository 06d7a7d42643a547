"""Reference implementation of record parsing, validation and flattening using Python's json module."""

import hashlib
import json
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation
from functools import cache

MALFORMED = object()


class JsonObject(dict):
    """A dict that keeps the last value for duplicate keys; ``members`` preserves all pairs in source order."""

    def __init__(self, members):
        super().__init__(members)
        self.members = members


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_decimal(number):
    try:
        return Decimal(number)
    except InvalidOperation:
        return Decimal(float(number))


@cache
def parse(text):
    """Parse JSON, reading integers as ``int`` and other numbers as exact ``Decimal``; return ``MALFORMED`` if invalid."""
    try:
        return json.loads(
            text,
            object_pairs_hook=JsonObject,
            parse_float=_parse_decimal,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return MALFORMED


def parse_record(text):
    value = parse(text)
    return value if isinstance(value, JsonObject) else None


def get_string_field(text, name):
    value = (parse_record(text) or {}).get(name)
    return value if isinstance(value, str) else None


def md5(text):
    return hashlib.md5(text.encode()).digest()


def json_type(value):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        JsonObject: "object",
    }
    return type_names.get(type(value), "number")


def parse_error(text):
    return (
        "malformed"
        if parse(text) is MALFORMED
        else "not_object" if parse_record(text) is None else None
    )


def count_error(text, name="author"):
    if parse_error(text):
        return parse_error(text)
    if name not in parse_record(text):
        return "missing_field"
    return {"string": None, "null": "null_value"}.get(
        json_type(parse_record(text)[name]), "wrong_type"
    )


def flatten_error(text):
    if parse_error(text):
        return parse_error(text)
    return (
        "empty_object"
        if not parse_record(text)
        else "null_value" if None in parse_record(text).values() else None
    )


def strict_error(text):
    return flatten_error(text) or (
        "missing_route"
        if "link" not in parse_record(text) or len(parse_record(text)) < 2
        else None
    )


def format_double(number):
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def compact(value):
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.members)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        format_double(float(value))
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def format_cell_value(value):
    return value if isinstance(value, str) else compact(value)


def flatten(text):
    return (
        {}
        if flatten_error(text)
        else {
            key: format_cell_value(value) for key, value in parse_record(text).items()
        }
    )


def utc_time(text):
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text, re.ASCII):
            return datetime(*map(int, re.findall(r"\d+", text)))
    except (TypeError, ValueError):
        pass
    return None


def iter_leaves(value, path=""):
    if isinstance(value, (dict, list)) and value:
        for segment, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(
                child, f"{path}/{str(segment).replace('~', '~0').replace('/', '~1')}"
            )
    else:
        yield path, json_type(value), (
            None if value is None else format_cell_value(value)
        )


def identity(value):
    """Return a hashable canonical key; two keys are equal if and only if their JSON values are equal."""
    if isinstance(value, dict):
        return frozenset((key, identity(item)) for key, item in value.items())
    return json_type(value), (
        tuple(map(identity, value)) if isinstance(value, list) else value
    )
