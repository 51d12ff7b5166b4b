"""Classify rejected messages into error categories that senders can act on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicrelay.functions.columns import let
from clinicrelay.functions.json import json_elements, deduplicated_json_members

# (pattern, placeholder) pairs for the parts that vary between errors with the same cause.
_ERROR_MASKING_RULES = (
    (r"(?s)\A(Invalid hmisCode: ).*", "$1<code>"),
    (r"(?s)\A(Invalid topic name: ).*", "$1<topic>"),
    (r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}", "<id>"),
    (r"\d+", "<n>"),
    (r"\s+", " "),
)

# Applied after each valid string literal has been replaced with an S.
# The first matching pattern determines the error category.
_SYNTAX_ERROR_PATTERNS = {
    "encoded_twice": r"\A\s*+S\s*+\z",
    "bare_value": r"\A\s*+(true|false|-?\d[\d.eE+-]*+)\s*+\z",
    "not_json": r"\A\s*+[^{\[]",
    "single_quotes": r"\A[^\"]*'",
    "control_character_in_text": r'\A[^"]*+"[^"\x00-\x1f]*+[\x00-\x1f]',
    "not_a_number": r"\b(NaN|Infinity)\b",
    "trailing_comma": r",\s*+[}\]]",
    "bad_escape": r'\A[^"]*+"[^"]*\\[^"\\/bfnrtu]',
}
# Matches a valid string literal, provided that no malformed one precedes it.
_VALID_STRING_PATTERN = r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrtu])*+"'


def error_template(error: Column | str) -> Column:
    """Mask the codes, IDs and numbers in an error message."""
    for pattern, placeholder in _ERROR_MASKING_RULES:
        error = F.regexp_replace(error, pattern, placeholder)
    return error


def breakage(message: Column, reason: Column) -> Column:
    """Classify a message by its rejection reason, splitting parse errors into subcategories."""
    return (
        F.when(reason.isNull(), "sound")
        .when(reason != "parse_error", reason)
        .when(deduplicated_json_members(message).isNotNull(), "mistyped_header")
        .when(json_elements(message).isNotNull(), "wrapped_in_array")
        .otherwise(_classify_syntax_error(message))
    )


def _classify_syntax_error(text: Column) -> Column:
    def classify(masked: Column) -> Column:
        opened, closed = (
            F.regexp_count(masked, F.lit(regex)) for regex in (r"[{\[]", r"[}\]]")
        )
        matches = [
            F.when(masked.rlike(regex), name)
            for name, regex in _SYNTAX_ERROR_PATTERNS.items()
        ]
        return F.coalesce(
            *matches, F.when(opened > closed, "cut_short").otherwise("other_syntax")
        )

    return let(F.regexp_replace(text, _VALID_STRING_PATTERN, "$1S"), classify)
