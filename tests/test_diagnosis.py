"""Parse error diagnosis tests using synthetic, deliberately malformed messages."""

import json

from clinicrelay.functions.syntax import find_syntax_error
from clinicrelay.operators.tracing import parse_errors
from tests.support import plain
from tests.support.tables import collect_sorted_by_offset, feed

CASES = {
    " \x00": ("blank", None, None),
    "{'msh': {}}": ("single_quotes", 2, None),
    '{"😀":"a\nb"}': ("control_character", 8, None),
    '{"a":[1, \n]}': ("trailing_comma", 11, None),
    '{"a":[1,}': ("trailing_comma", 9, None),
    '{"a":NaN}': ("bare_nan", 6, None),
    '{"a":-Infinity}': ("bad_syntax", 7, None),
    '{"a":01}': ("bad_syntax", 7, None),
    '{"a":1.e1}': ("bad_syntax", 8, None),
    '{"a":"\\u12x4"}': ("bad_syntax", 11, None),
    "not json": ("bad_syntax", 2, None),
    '{"msh":{"a":tru': ("cut_short", None, None),
    "-": ("cut_short", None, None),
    '"{}" x': ("string_root", None, None),
    " [{}],": ("array_root", None, None),
    "1.5e3 x": ("scalar_root", None, None),
    '{"clinician":{},"msh":{"mflCode":[]}} {': ("mistyped_field", None, "clinician"),
    '{"dispensedDrugs":[null,7],"msh":1}': ("mistyped_field", None, "dispensedDrugs[]"),
}
# Combined, these suffixes complete any partial token and then any object member or array element.
TOKEN_SUFFIXES = [
    "",
    "0",
    '"',
    'n"',
    '0000"',
    *(w[n:] for w in ("true", "null") for n in (1, 2, 3)),
]
VALUE_SUFFIXES = [f"{a}{b}}}}}" for a in ("", ":0", '"":0') for b in ("", "]", "}]")]


def is_valid_json_prefix(prefix):
    for suffix in (
        token + value for token in TOKEN_SUFFIXES for value in VALUE_SUFFIXES
    ):
        try:
            return plain.parse_first_json_value(prefix + suffix) is not None
        except ValueError:
            continue
    return False


def test_reports_type_and_location_of_each_parse_error(spark):
    errors_df = parse_errors(
        feed(spark, []), feed(spark, [*CASES, "null", '{"msh":{}}'])
    )
    assert [row[3:] for row in collect_sorted_by_offset(errors_df)] == list(
        CASES.values()
    )


def test_routed_feeds_report_only_header_errors_and_ignore_blank_messages(spark):
    payloads = [None, '{"clinician":{},"msh":{"mflCode":[]}}', '{"clinician":{}}']
    errors_df = parse_errors(feed(spark, payloads), feed(spark, []))
    assert [row[2:] for row in errors_df.collect()] == [
        (1, "mistyped_field", None, "msh.mflCode")
    ]


def test_error_position_is_end_of_shortest_invalid_json_prefix(spark):
    valid_json = json.dumps({"a": [-10.5e-30, True, {"b": None}], "é": "\n", "c": {}})
    payloads = [
        valid_json[:index] + replacement + valid_json[index + 1 :]
        for index in range(1, len(valid_json))
        for replacement in ("", ",", '"', "}", "]", ":", "0", "e", "\\", ".")
    ]
    for payload, error in (
        feed(spark, payloads)
        .select("msg_value", find_syntax_error("msg_value"))
        .collect()
    ):
        invalid_positions = (
            end
            for end in range(1, len(payload) + 1)
            if not is_valid_json_prefix(payload[:end])
        )
        assert error.bad_position == next(invalid_positions, None), payload
