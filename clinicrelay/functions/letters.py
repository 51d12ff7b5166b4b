"""Format and parse dead-letter payloads.

Consumers expect the original message embedded verbatim and nothing escaped, so a dead letter is
often invalid JSON. It is therefore built with string formatting and parsed with a regex, never
with a JSON library.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicrelay.functions.columns import map_lookup

# The dead-letter wire format and the regex that parses it.
DEAD_LETTER_FORMAT = '{"error":"%s","originalMessage":%s}'
DEAD_LETTER_PATTERN = r'(?s)\A\{"error":"([^"]*)","originalMessage":(.*)\}\z'

# Error message for each rejection reason. The last two are followed by the invalid value.
ERROR_TEXTS = {
    "empty_message": "Empty message",
    "parse_error": "JSON parse error: malformed or mistyped JSON",
    "missing_header": "Missing msh header",
    "missing_code": "Missing hmisCode",
    "invalid_code": "Invalid hmisCode: ",
    "invalid_destination": "Invalid topic name: ",
}


def error_text(reason: Column, raw_code: Column, destination: Column) -> Column:
    """Return the error message for a rejection reason, or null if the reason is null."""
    invalid_value = (
        F.when(reason == "invalid_code", raw_code)
        .when(reason == "invalid_destination", destination)
        .otherwise("")
    )
    return F.concat(map_lookup(ERROR_TEXTS, reason), invalid_value)


def wrap_dead_letter(error: Column | str, message: Column | str) -> Column:
    """Wrap a rejected message in a dead letter. Double quotes in the error become single quotes."""
    return F.format_string(
        DEAD_LETTER_FORMAT,
        F.translate(error, '"', "'"),
        F.coalesce(message, F.lit("null")),
    )


def is_letter(text: Column | str) -> Column:
    """Return whether the entire string matches the dead-letter format. Never null."""
    return F.rlike(text, F.lit(DEAD_LETTER_PATTERN)).eqNullSafe(True)


def extract_error_text(dead_letter: Column | str) -> Column:
    """Extract the error message from a dead letter verbatim."""
    return F.regexp_extract(dead_letter, DEAD_LETTER_PATTERN, 1)


def extract_original_message(dead_letter: Column) -> Column:
    """Extract the original message from a dead letter, or null if the original was null."""
    null_dead_letter = DEAD_LETTER_FORMAT % (ERROR_TEXTS["empty_message"], "null")
    return F.when(
        dead_letter != null_dead_letter,
        F.regexp_extract(dead_letter, DEAD_LETTER_PATTERN, 2),
    )
