"""Parse JSON messages and strictly validate them against a schema.

Only the first JSON value in the text is parsed, unknown keys are ignored, and duplicate keys keep
their last value. A type mismatch in any schema field invalidates the message, even if the same key
appears again later. Leaf fields can be strings, integers or doubles.

Type-checking every field would triple the cost per message. Instead, each message is parsed once
with its leaf fields as strings, and only the few flagged by a regex pre-check are validated field
by field.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from clinicrelay.functions.columns import let
from clinicrelay.functions.json import (
    CORRUPT_RECORD_COL,
    json_elements,
    json_members,
    json_string,
    json_type,
    read_json,
    tag_strings,
)
from clinicrelay.functions.text import padded_pattern

# Number formats that are valid in a numeric field whether quoted or unquoted.
_PLAIN_NUMBER = {IntegerType(): r"-?\d{1,9}", DoubleType(): r"-?\d{1,99}(?:\.\d++)?"}
# A Unicode-escaped letter, which could make the regex pre-check miss a key.
_ESCAPED_ASCII_LETTER = r"\\u00[4-7]"
# Strings that represent null in a numeric field, and strings that represent a non-finite double.
_QUOTED_NULL = padded_pattern("(null)?")
_NOT_FINITE = r"\A(NaN|-?Infinity|-?INF)\z"
# All other strings accepted in a numeric field.
_QUOTED_NUMBER = {
    IntegerType(): padded_pattern(r"[+-]?\d++"),
    DoubleType(): padded_pattern(r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?")
    + f"|{_NOT_FINITE}",
}
_NULL_ROOT = r"\A[ \t\r\n]*+null\b"


def parse_lenient(text: Column | str, schema: StructType) -> Column:
    """Parse JSON text with ``schema``, reading numeric fields as strings without type validation."""
    return read_json(
        text,
        _replace_numeric_types(StringType(), schema).add(
            CORRUPT_RECORD_COL, StringType()
        ),
    )


def null_if_invalid(parsed: Column, text: Column | str, schema: StructType) -> Column:
    """Return the :func:`parse_lenient` result, or null if the text is malformed or has type errors.

    The JSON value ``null`` is valid and yields a struct whose fields are all null.
    """
    is_parsed = parsed.isNotNull() & parsed[CORRUPT_RECORD_COL].isNull()

    def validate(raw_json: Column) -> Column:
        has_valid_types = F.size(find_type_errors(raw_json, schema)) == 0
        return F.when(raw_json.rlike(_NULL_ROOT), parsed).when(
            is_parsed & has_valid_types, _unquote_overflowed_numbers(parsed, schema)
        )

    return F.when(is_parsed & ~_may_have_type_errors(text, schema), parsed).otherwise(
        let(text, validate)
    )


def cast_numeric_fields(validated: Column, data_type: DataType) -> Column:
    """Cast a validated value's numeric fields to their schema types. Integers truncate toward zero."""
    return validated.try_cast(_replace_numeric_types(DoubleType(), data_type)).try_cast(
        data_type
    )


def find_type_errors(text: Column | str, schema: StructType) -> Column:
    """Return all type mismatches in a JSON object as (field_path, found_type) structs.

    Errors are listed in document order. The contents of a mismatched value are not checked.
    Returns null unless the text is a well-formed object.
    """
    return _member_type_errors(tag_strings(text), schema, F.lit(None).cast("string"))


def _value_type_errors(value: Column, data_type: DataType, path: Column) -> Column:
    found_type = json_type(value)
    no_errors = F.array()
    if isinstance(data_type, StructType):
        type_matches = found_type == "object"
        nested_errors = _member_type_errors(value, data_type, path)
    elif isinstance(data_type, ArrayType):
        type_matches = found_type == "array"
        nested_errors = _element_type_errors(value, data_type, path)
    elif isinstance(data_type, NumericType):
        type_matches = _is_valid_number(value, data_type)
        nested_errors = no_errors
    else:
        type_matches = ~found_type.isin("object", "array")
        nested_errors = no_errors
    error = F.struct(path.alias("field_path"), found_type.alias("found_type"))
    return (
        F.when(value.isNull(), no_errors)
        .when(type_matches, nested_errors)
        .otherwise(F.array(error))
    )


def _member_type_errors(value: Column, schema: StructType, path: Column) -> Column:
    keys_by_type = defaultdict(list)
    for field in schema:
        keys_by_type[field.dataType].append(field.name)

    def check_member(member: Column) -> Column:
        errors = F.array()
        for data_type, keys in keys_by_type.items():
            value_errors = _value_type_errors(
                member["value"], data_type, F.concat_ws(".", path, member["key"])
            )
            errors = F.when(member["key"].isin(keys), value_errors).otherwise(errors)
        return errors

    return F.flatten(F.transform(json_members(value), check_member))


def _element_type_errors(value: Column, array_type: ArrayType, path: Column) -> Column:
    def check_element(element: Column) -> Column:
        return _value_type_errors(
            element, array_type.elementType, F.concat(path, F.lit("[]"))
        )

    return F.flatten(F.transform(json_elements(value), check_element))


def _is_valid_number(value: Column, data_type: NumericType) -> Column:
    content = json_string(value)
    valid_quoted = (
        content.rlike(_QUOTED_NUMBER[data_type])
        & cast_numeric_fields(content, data_type).isNotNull()
    )
    valid_unquoted = cast_numeric_fields(
        _unquote_overflowed_numbers(value, data_type), data_type
    ).isNotNull()
    return F.when(content.isNull(), valid_unquoted).otherwise(
        content.rlike(_QUOTED_NULL) | valid_quoted
    )


def _unquote_overflowed_numbers(value: Column, data_type: DataType) -> Column:
    """Strip the quotes Spark adds when it reads a number that overflows a double as "Infinity"."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _unquote_overflowed_numbers(item, data_type.elementType)
        )
    if isinstance(data_type, NumericType):
        return F.btrim(value, F.lit('"'))
    result = value
    for field in data_type:
        if _replace_numeric_types(StringType(), field.dataType) != field.dataType:
            unquoted = _unquote_overflowed_numbers(value[field.name], field.dataType)
            result = result.withField(field.name, unquoted)
    return result


def _may_have_type_errors(text: Column | str, schema: StructType) -> Column:
    """Return false if a regex scan rules out a type mismatch at every occurrence of a leaf key."""
    leaf_fields = set(_iter_leaf_fields(schema))
    string_keys = "|".join(
        sorted(
            f'"{key}"' for key, data_type in leaf_fields if data_type == StringType()
        )
    )
    patterns = [rf'"(?=\s*+:\s*+[\[{{])(?<={string_keys})', _ESCAPED_ASCII_LETTER]
    patterns += sorted(
        rf'"{key}"\s*+:\s*+(?!null|("?){_PLAIN_NUMBER[data_type]}\1\s*+[,}}])'
        for key, data_type in leaf_fields
        if data_type in _PLAIN_NUMBER
    )
    return reduce(or_, [F.rlike(text, F.lit(pattern)) for pattern in patterns])


def _iter_leaf_fields(
    data_type: DataType, key: str = ""
) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, key)
    else:
        yield key, data_type


def _replace_numeric_types(replacement: DataType, data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _replace_numeric_types(replacement, field.dataType)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_numeric_types(replacement, data_type.elementType))
    return replacement if isinstance(data_type, NumericType) else data_type
