"""SQL expressions for row keys."""


def content_key(text: str) -> str:
    """Return the 16-byte MD5 digest of the UTF-8 text, used as a line's row key and identity."""
    return f"unhex(md5({text}))"


def hex_key(key: str) -> str:
    """Encode a binary key as lowercase hex, preserving sort order."""
    return f"lower(hex({key}))"


def key_prefix_as_uint(key: str) -> str:
    """Return a key's first four bytes as an unsigned integer, right-padding shorter keys with zero bytes."""
    return f"bigint(conv(hex(rpad({key}, 4, x'00')), 16, 10))"


def last_byte(key: str) -> str:
    """Return a key's last byte as an unsigned integer, or null for an empty key."""
    return f"int(conv(hex(substr({key}, -1, 1)), 16, 10))"
