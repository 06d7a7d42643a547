"""Traversals of arbitrarily nested JSON, which Spark expressions cannot perform. These run on executors.

Both public functions take valid JSON with strings marked as described in ``json_text``. Numbers can
therefore be kept as text, without losing precision, and still be distinguished from strings.
"""

import hashlib
import json
import sys
from collections.abc import Callable
from json.scanner import py_make_scanner

_LITERAL_TEXT = {True: "true", False: "false", None: None}


def leaves(marked_json: str) -> list[tuple[str, str | None]]:
    """Return the JSON Pointer and marked value of each scalar, null, empty array and empty object."""
    result = []
    stack = [("", _load_json(marked_json, str))]
    while stack:
        path, node = stack.pop()
        if isinstance(node, str):
            result.append((path, _replace_lone_surrogates(node)))
        elif not isinstance(node, (dict, list)):
            result.append((path, _LITERAL_TEXT[node]))
        elif not node:
            result.append((path, str(node)))
        elif isinstance(node, list):
            stack.extend((f"{path}/{index}", child) for index, child in enumerate(node))
        else:
            stack.extend(
                (f"{path}/{_escape_pointer_token(key[1:])}", child)
                for key, child in node.items()
            )
    return result


def value_digest(marked_json: str) -> bytes:
    """Return a SHA-256 digest of the canonical form, so that equal JSON values hash identically."""
    canonical_items = []
    stack = [_load_json(marked_json, _canonicalize_number)]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            canonical_items.append(sorted(node))
            stack.extend(map(node.get, canonical_items[-1]))
        elif isinstance(node, list):
            canonical_items.append(len(node))
            stack.extend(node)
        else:
            canonical_items.append(node)
    return hashlib.sha256(json.dumps(canonical_items).encode()).digest()


def _load_json(text: str, number: Callable[[str], str]):
    """Decode JSON, falling back to the Python scanner, whose depth limit (unlike the C scanner's) can be raised."""
    decoder = json.JSONDecoder(parse_int=number, parse_float=number)
    try:
        return decoder.decode(text)
    except RecursionError:
        decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _canonicalize_number(number: str) -> str:
    """Return the canonical string representation of a decimal number."""
    mantissa, _, exponent = number.lower().partition("e")
    integer_part, _, fraction = mantissa.partition(".")
    digits = (integer_part + fraction).lstrip("-0")
    significant = digits.rstrip("0")
    if not significant:
        return "0"
    scale = int(exponent or 0) - len(fraction) + len(digits) - len(significant)
    return f"{'-' if number[0] == '-' else ''}{significant}e{scale}"


def _escape_pointer_token(key: str) -> str:
    return _replace_lone_surrogates(key).replace("~", "~0").replace("/", "~1")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, matching Spark's parser."""
    return text if text.isascii() else text.encode(errors="replace").decode()
