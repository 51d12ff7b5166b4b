"""Parse message payloads into typed columns. Every stage supports batch and streaming input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinicrelay.functions.json import (
    json_string,
    json_text,
    json_type,
    deduplicated_json_members,
    scalar_text,
    tag_strings,
    tag_strings_preserving_numbers,
)
from clinicrelay.functions.text import is_blank
from clinicrelay.functions.validation import (
    null_if_invalid,
    parse_lenient,
    find_type_errors,
    cast_numeric_fields,
)
from clinicrelay.schemas import (
    DECODED_DRUGS_TYPE,
    DISPENSATION_FIELDS,
    DISPENSATION_MESSAGE_SCHEMA,
    DRUGS_KEY,
    HEADER_FIELDS,
    HEADER_KEY,
    ROUTED_MESSAGE_SCHEMA,
)
from clinicrelay.session import built_once


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown moves a filter on an ordinary column below its projection, inlining the
    column's expression at each reference. Wrapping the column in a generator prevents this.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def decode_headers(messages: DataFrame, *body_keys: str) -> DataFrame:
    """Add ``status`` and the seven header columns, which are null unless the status is ok.

    The status is, in order of precedence, empty_message, parse_error, missing_header or ok.
    If ``body_keys`` are given, the same parse also adds ``body``: a struct of the JSON values of
    those top-level keys, regardless of type.
    """
    error_status = F.when(is_blank("msg_value"), "empty_message").otherwise(
        "parse_error"
    )
    body = F.struct(*[f"_message.{key}" for key in body_keys]).alias("body")
    columns = (
        [*_build_header_columns(scalar_text), body]
        if body_keys
        else _build_header_columns()
    )
    return _with_parsed_message(messages, ROUTED_MESSAGE_SCHEMA, body_keys).select(
        *messages.columns, _decode_status(error_status), *columns
    )


def decode_dispensations(messages: DataFrame) -> DataFrame:
    """Add ``status``, the header and body columns and the typed ``drugs`` array.

    The status is parse_error (blank messages included), missing_header or ok, and the other
    columns are null unless it is ok.
    """

    def get_body_field(key: str) -> Column:
        return F.when(F.isnotnull(f"_message.{HEADER_KEY}"), F.col(f"_message.{key}"))

    return _with_parsed_message(messages, DISPENSATION_MESSAGE_SCHEMA).select(
        *messages.columns,
        _decode_status(F.lit("parse_error")),
        *_build_header_columns(),
        *[get_body_field(key).alias(name) for key, name in DISPENSATION_FIELDS.items()],
        cast_numeric_fields(get_body_field(DRUGS_KEY), DECODED_DRUGS_TYPE).alias(
            "drugs"
        ),
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Keep the decoded messages whose status is ok."""
    return decoded.where(F.col("status") == "ok").drop("status")


def drug_lines(dispensations: DataFrame) -> DataFrame:
    """Explode the ``drugs`` array into one row per element, numbered from 1."""
    other_columns = [name for name in dispensations.columns if name != "drugs"]
    return dispensations.select(
        *other_columns, F.posexplode("drugs").alias("index", "drug")
    ).select(
        *other_columns,
        (F.col("index") + 1).alias("line_number"),
        F.isnull("drug").alias("is_null_line"),
        "drug.*",
    )


def extract_extra_fields(messages: DataFrame) -> DataFrame:
    """Return one row per parseable message and top-level non-header key, with type and value."""
    value = F.col("value")
    return (
        decode_headers(messages)
        .where(F.col("status").isin("ok", "missing_header"))
        .select(
            *messages.columns,
            F.inline(
                deduplicated_json_members(tag_strings_preserving_numbers("msg_value"))
            ),
        )
        .where(F.col("key") != HEADER_KEY)
        .select(
            *messages.columns,
            F.col("key").alias("field_name"),
            json_type(value).alias("json_type"),
            json_string(value).alias("string_value"),
            json_text(value).alias("value_json"),
        )
    )


def find_dispensation_type_errors(messages: DataFrame) -> DataFrame:
    """Return one row per well-formed dispensation and distinct (field_path, found_type) error."""
    invalid_messages = decode_dispensations(messages).where(
        F.col("status") == "parse_error"
    )
    type_errors = F.array_distinct(
        find_type_errors("msg_value", DISPENSATION_MESSAGE_SCHEMA)
    )
    return invalid_messages.select(*messages.columns, F.inline(type_errors))


def _with_parsed_message(
    messages: DataFrame, schema: StructType, body_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``_message``: a struct of the schema's fields, or null if the payload is invalid."""
    parsed, validated = _build_parse_columns(tuple(schema), body_keys)
    return with_column_computed_once(
        messages.withColumn("_loose", parsed), "_message", validated
    )


@built_once
def _build_parse_columns(
    fields: tuple[StructField, ...], body_keys: tuple[str, ...]
) -> tuple[Column, Column]:
    parse_schema = StructType(
        [*fields, *(StructField(key, StringType()) for key in body_keys)]
    )
    parsed = parse_lenient(
        tag_strings("msg_value") if body_keys else "msg_value", parse_schema
    )
    return parsed, null_if_invalid(
        F.col("_loose"), "msg_value", StructType(list(fields))
    )


def _decode_status(error_status: Column) -> Column:
    return (
        F.when(F.isnull("_message"), error_status)
        .when(F.isnull(f"_message.{HEADER_KEY}"), "missing_header")
        .otherwise("ok")
        .alias("status")
    )


def _build_header_columns(
    convert: Callable[[Column], Column] = lambda col: col,
) -> list[Column]:
    header = f"_message.{HEADER_KEY}"
    return [
        convert(F.col(f"{header}.{key}")).alias(name)
        for key, name in HEADER_FIELDS.items()
    ]
