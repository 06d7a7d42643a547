"""SQL expressions for URLs, timestamps and byte escapes in field values."""

import string


def extract_host(url: str) -> str:
    """Extract the lowercased host from ``scheme://user@host:port/...``, or null if there is none."""
    authority = f"regexp_extract({url}, '^[A-Za-z]+://([^/?#]*)', 1)"
    host = rf"regexp_replace(substring_index({authority}, '@', -1), r':[0-9]*\z', '')"
    return f"nullif(translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '')"


def parse_utc_timestamp(text: str) -> str:
    """Parse exactly ``YYYY-MM-DDThh:mm:ssZ``, independent of the session time zone; null for anything else."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast(left({text}, 19) AS timestamp_ntz) END"


def hour_start(ts: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def is_byte_escaped(text: str) -> str:
    r"""Check whether text is printable ASCII with at least one ``\xNN`` escape and no other backslashes."""
    pattern = r"\A(?:[ -\[\]-~]++|\\x[0-9A-F]{2})*+\z"
    return rf"(contains({text}, r'\x') AND {text} RLIKE r'{pattern}')"


def decode_byte_escapes(text: str) -> str:
    r"""Decode each ``\xNN`` in byte-escaped text once; null if the result is invalid UTF-8."""
    segment_hex = "if(i = 0, hex(piece), concat(left(piece, 2), hex(substr(piece, 3))))"
    text_hex = rf"array_join(transform(split({text}, r'\\x'), (piece, i) -> {segment_hex}), '')"
    return f"try_validate_utf8(string(unhex({text_hex})))"
