"""Parse JSON without a fixed schema while preserving value types.

With a string schema, ``from_json`` returns the same result for the string ``"7"`` and the number
``7``. To tell them apart, every string except object keys is first prefixed with a tag. A *value*
in this module is what ``from_json`` then returns: a tagged string, the JSON text of any other type,
or null. Numbers in that text are round-tripped through a double, unless they were first converted
to strings with their own tag.

The VARIANT type also preserves types, but a single message can fail a job that uses it: deep
nesting overflows the stack, and an unpaired surrogate in a key raises an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from clinicrelay.functions.columns import let, map_lookup
from clinicrelay.functions.text import null_if_blank

# A field with this name is populated when the input cannot be parsed with the requested schema.
CORRUPT_RECORD_COL = "_unread"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
}
_MARK, _NUMBER_MARK = "~", "#"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"?+'
_KEY_PATTERN = rf'"{_REST_OF_STRING}(?=\s*+:)'
# A value that starts with any other character is a number.
_TYPE_BY_FIRST_CHAR = {
    _MARK: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def read_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse strict JSON with ``from_json``. Text after the first value is ignored."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def tag_strings(text: Column | str) -> Column:
    """Tag the string values in JSON text so that their type survives parsing."""
    string_pattern = (
        _build_skip_pattern('[^"]++', _KEY_PATTERN) + f'"({_REST_OF_STRING})'
    )
    return F.regexp_replace(text, string_pattern, f'$1"{_MARK}$2')


def tag_strings_preserving_numbers(text: Column | str) -> Column:
    """Like :func:`tag_strings`, but preserve numbers exactly. The JSON must be well-formed."""
    number_pattern = (
        _build_skip_pattern(r'[^"\d-]++', f'"{_REST_OF_STRING}') + r"([\d.eE+-]++)"
    )
    return F.regexp_replace(tag_strings(text), number_pattern, f'$1"{_NUMBER_MARK}$2"')


def scalar_text(value: Column) -> Column:
    """Return the content of a string, or the text of a number or boolean."""
    return F.coalesce(json_string(value), value)


def json_type(value: Column) -> Column:
    """Return the JSON type: string, number, boolean, null, object or array."""
    inferred_type = map_lookup(_TYPE_BY_FIRST_CHAR, F.substring(value, 1, 1))
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(inferred_type, F.lit("number"))
    )


def json_string(value: Column) -> Column:
    """Return the content of a string, or null for any other value."""
    return F.when(value.startswith(_MARK), _strip_tag(value))


def non_blank_string(value: Column) -> Column:
    """Return the content of a non-blank string, or null for any other value."""
    return null_if_blank(json_string(value))


def json_text(value: Column) -> Column:
    """Serialise the value as plain JSON, with tags removed."""
    quoted = F.btrim(F.to_json(F.array(_strip_tag(value))), F.lit("[]"))
    number_pattern = (
        _build_skip_pattern('[^"]++', _KEY_PATTERN, f'"{_MARK}{_REST_OF_STRING}')
        + f'"{_NUMBER_MARK}([^"]*+)"'
    )
    string_pattern = (
        _build_skip_pattern('[^"]++', _KEY_PATTERN) + f'"{_MARK}?({_REST_OF_STRING})'
    )
    untagged = F.regexp_replace(
        F.regexp_replace(value, number_pattern, "$1$2"), string_pattern, '$1"$2'
    )
    return (
        F.when(value.startswith(_MARK), quoted)
        .when(value.startswith(_NUMBER_MARK), _strip_tag(value))
        .otherwise(F.coalesce(untagged, F.lit("null")))
    )


def json_fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys from an object into a struct. Non-objects yield only nulls."""
    return read_json(
        value, StructType([StructField(key, StringType()) for key in keys])
    )


def json_members(value: Column | str) -> Column:
    """Return (key, value) pairs in source order, duplicate keys included; null for non-objects."""
    return F.map_entries(read_json(value, "map<string,string>"))


def json_elements(value: Column) -> Column:
    """Return the elements of an array, or null for any other value."""
    return read_json(value, "array<string>")


def deduplicated_json_members(text: Column | str) -> Column:
    """Like :func:`json_members`, but keep only the last entry per key and sort by key."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(entry["key"].alias("key"), -index, entry.alias("entry"))

    def keep_first_per_key(rows: Column) -> Column:
        return F.filter(
            rows, lambda row, i: ~row["key"].eqNullSafe(F.get(rows, i - 1)["key"])
        )

    return let(
        F.sort_array(F.transform(json_members(text), with_sort_key)), keep_first_per_key
    )["entry"]


def _build_skip_pattern(*patterns: str) -> str:
    """Build a regex that captures any run of ``patterns`` from the end of the previous match."""
    return rf"\G((?:{'|'.join(patterns)})*+)"


def _strip_tag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(len(_MARK) + 1))
