"""Locate strict JSON syntax errors, since Spark's parser does not report their position.

Only used to diagnose messages that Spark has already rejected, never to extract values.
"""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WELL_FORMED = "mistyped_field"

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_VALUE_STARTS = '{["-0123456789tfn'
# The longest valid prefix of a string, number or literal. Groups match only for complete tokens.
_SCALAR = re.compile(
    r"""
      "(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+
        (?:(") | \\(?:u[0-9a-fA-F]{0,3})?)?
    | -?(?:0|[1-9][0-9]*+) (?:\.(?![0-9]) | (?:\.[0-9]++)? (?:[eE][+-]?([0-9]++)? | ()))
    | (true|false|null) | - | t(?:ru?)? | f(?:a(?:ls?)?)? | n(?:ul?)?
    """,
    re.VERBOSE,
)
_ROOT_ERROR_KINDS = {'"': "string_root", "[": "array_root", "{": WELL_FORMED}
_SYNTAX_ERROR_TYPE = pa.struct(
    [("breakage", pa.string()), ("bad_position", pa.int32())]
)


def find_syntax_error(text: Column | str) -> Column:
    """Return a (breakage, bad_position) struct for the first JSON value in a string.

    ``bad_position`` is the 1-based code point position of the first character that is invalid in
    strict JSON. ``breakage`` is the error category: blank; single_quotes, control_character,
    trailing_comma, bare_nan or bad_syntax for an invalid character; cut_short for truncated input;
    string_root, array_root or scalar_root for a non-object; or mistyped_field for a well-formed
    object.
    """

    @F.arrow_udf("struct<breakage: string, bad_position: int>")
    def diagnose_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_diagnose_syntax(raw or "") for raw in texts.to_pylist()],
            _SYNTAX_ERROR_TYPE,
        )

    return diagnose_batch(F.make_valid_utf8(text))


def _diagnose_syntax(text: str) -> tuple[str, int | None]:
    if max(text, default="") <= " ":
        return "blank", None
    error_pos = _find_first_error_index(text)
    if error_pos is None:
        return _ROOT_ERROR_KINDS.get(text.lstrip()[0], "scalar_root"), None
    if error_pos == len(text):
        return "cut_short", None
    checks = {
        "single_quotes": text[error_pos] == "'",
        "control_character": text[error_pos] < " ",
        "trailing_comma": text[error_pos] in "}]"
        and text[:error_pos].rstrip(" \t\r\n").endswith(","),
        "bare_nan": text.startswith("NaN", error_pos),
    }
    return (
        next((name for name, matched in checks.items() if matched), "bad_syntax"),
        error_pos + 1,
    )


def _find_first_error_index(text: str) -> int | None:
    """Return the index at which parsing the first JSON value fails, or None if it is valid."""
    bracket_stack = []
    expected = _VALUE_STARTS
    at_key = False
    pos = 0
    while True:
        pos = _WHITESPACE.match(text, pos).end()
        if pos == len(text) or (char := text[pos]) not in expected:
            return pos
        scalar = _SCALAR.match(text, pos)
        pos = scalar.end() if scalar else pos + 1
        if scalar and not scalar.lastindex:
            return pos
        if char in "{[":
            bracket_stack.append("}" if char == "{" else "]")
        elif char in "}]":
            bracket_stack.pop()

        if char in "{[,:":
            at_key = char != ":" and bracket_stack[-1] == "}"
            expected = ('"' if at_key else _VALUE_STARTS) + (
                bracket_stack[-1] if char in "{[" else ""
            )
        elif scalar and at_key:
            expected = ":"
        elif bracket_stack:
            expected = "," + bracket_stack[-1]
        else:
            return None
