"""Repair malformed JSON objects. Runs on executors, and only on rejected rows."""

import re

_TOKEN_PATTERN = re.compile(
    r"""
      (?P<string> "(?:[^"\\]|\\.)*+" | '(?:[^'\\]|\\.)*+' )
    | (?P<unclosed> ["'].* )
    | (?P<punctuation> [{}\[\],:] )
    | (?P<word> [^\s{}\[\],:"']+ )
    """,
    re.DOTALL | re.VERBOSE,
)
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def mend(text: str) -> tuple[str, str] | None:
    """Repair the first object in ``text`` and return it with a comma-separated list of the errors fixed.

    Values are never inferred: a trailing field that may be truncated is dropped. The result can
    still be invalid, so it must go through the strict parser like any other input.
    """
    start = text.find("{")
    if start < 0:
        return None
    errors = {"leading_text"} if text[:start].strip(" \t\r\n") else set()
    tokens: list[str] = []
    depth, last_field_end = 0, 1
    for match in _TOKEN_PATTERN.finditer(text, start):
        token = _repair_token(match.group(), errors)
        if token == "," and tokens[-1] in ("{", "[", ","):
            errors.add("stray_comma")
            continue
        if token in ("}", "]") and tokens[-1] == ",":
            errors.add("stray_comma")
            tokens.pop()
        tokens.append(token)
        depth += (token in ("{", "[")) - (token in ("}", "]"))
        if depth == 1 and (
            token in (",", "}", "]") or match["string"] and tokens[-2] == ":"
        ):
            last_field_end = len(tokens) - (token == ",")
        if depth == 0:
            if text[match.end() :].strip(" \t\r\n"):
                errors.add("trailing_text")
            break
    else:
        errors.add("cut_off")
        tokens[last_field_end:] = ["}"]
    return " ".join(tokens), ",".join(sorted(errors))


def _repair_token(token: str, errors: set[str]) -> str:
    if token in _NON_FINITE_LITERALS:
        errors.add("not_finite")
        return "null"
    if token[0] == "'":
        errors.add("single_quotes")
        replacements = {"\\'": "'", '"': '\\"'}
        token = (
            '"'
            + re.sub(
                r'\\.|"', lambda m: replacements.get(m.group(), m.group()), token[1:-1]
            )
            + '"'
        )
    if token[0] == '"':
        error = "control_character"
        repaired = re.sub(r"[\x00-\x1f]", lambda m: f"\\u{ord(m[0]):04x}", token)
    else:
        error = "leading_zero"
        repaired = re.sub(r"^(-?)0+(?=[0-9])", r"\1", token)
    if repaired != token:
        errors.add(error)
    return repaired
