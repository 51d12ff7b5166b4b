"""Tests for message decoding. All messages are synthetic, and most are deliberately malformed."""

import json
import math
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clinicrelay.operators.decoding import (
    decode_dispensations,
    decode_headers,
    find_dispensation_type_errors,
    drug_lines,
    extract_extra_fields,
)
from clinicrelay.plans.decoding import capture_extra_fields
from clinicrelay.schemas import (
    DISPENSATION_FIELDS,
    DRUG_FIELDS,
    HEADER_FIELDS,
    POSITION_COLUMNS,
)
from clinicrelay.sources.tables import ROUTED_FEEDS, scan_feeds
from tests.support import plain
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.messages import dispensation, drug, make_message
from tests.support.tables import collect_sorted_by_offset, feed

JSON_SCALARS = st.sampled_from(
    [
        "null",
        "true",
        "7",
        "-12",
        "9" * 45,
        '""',
        '" 8 "',
        '"x"',
        '"{}"',
        '"[1]"',
        '"\\u00e9\\n"',
    ]
)
NON_SCALARS = st.sampled_from(["{}", "[]", '{"a":1,"a":2}', "[null]", "NaN"])
JSON_VALUES = JSON_SCALARS | NON_SCALARS


def json_objects(*field_specs):
    """Return a strategy that generates JSON objects as strings, so that duplicate keys can occur."""
    pairs = st.one_of(
        *[
            st.tuples(st.sampled_from(list(keys)), values)
            for keys, values in field_specs
        ]
    )
    return st.lists(pairs, max_size=4).map(
        lambda items: "{" + ",".join(f'"{key}":{value}' for key, value in items) + "}"
    )


DRUG_LISTS = st.lists(
    json_objects((DRUG_FIELDS, JSON_VALUES)) | JSON_VALUES, max_size=3
).map(lambda drugs: f"[{','.join(drugs)}]")
MESSAGES = json_objects(
    (["msh"], json_objects((HEADER_FIELDS, JSON_VALUES))),
    (["msh"], json_objects((HEADER_FIELDS, JSON_SCALARS))),
    (["dispensedDrugs"], DRUG_LISTS),
    (["msh", "MSH", "dispensedDrugs", "clinician", "_unread"], JSON_VALUES),
)


def assert_decoding_matches_reference(spark, payloads):
    stages = [
        (decode_headers, plain.header, [*HEADER_FIELDS.values()]),
        (
            decode_dispensations,
            plain.dispensation,
            [*HEADER_FIELDS.values(), *DISPENSATION_FIELDS.values(), "drugs"],
        ),
    ]
    for spark_decoder, reference_decoder, columns in stages:
        for row in spark_decoder(feed(spark, payloads)).collect():
            status, fields = reference_decoder(row.msg_value)
            expected = (status, fields or [None] * len(columns))
            assert (
                row.status,
                [row[name] for name in columns],
            ) == expected, row.msg_value


@given(texts=st.lists(MESSAGES, min_size=40, max_size=40))
def test_decoding_matches_reference_for_random_messages(spark, texts):
    assert_decoding_matches_reference(spark, texts + [text + " }" for text in texts])


def test_decoding_matches_reference_for_edge_cases(spark):
    rows = generate_edge_case_tables(seed=2)["dispensations"]
    assert_decoding_matches_reference(spark, [row["msg_value"] for row in rows])


def test_decoding_matches_reference_for_corruption_at_every_position(spark):
    valid_json = dispensation(
        note='a "b"', dispensedDrugs=[drug(unitQuantityPerDose=1.5), None]
    )
    corrupted_variants = [
        valid_json[:position] + replacement + suffix
        for position in range(len(valid_json))
        for replacement in ("", ",", "\n", "\\", '"', "}")
        for suffix in ("", valid_json[position + 1 :])
    ]
    assert_decoding_matches_reference(spark, corrupted_variants)


@pytest.mark.parametrize(
    ("key", "accepted", "refused"),
    [
        (
            "quantityDispensed",
            [
                ("3", 3),
                (3.7, 3),
                (-3.7, -3),
                ("\t+4 ", 4),
                (1e3, 1000),
                (" ", None),
                (None, None),
            ],
            [
                "abc",
                "3.7",
                "1 2",
                "1,5",
                "\x7f3",
                "３",
                True,
                2**31,
                str(-(2**31) - 1),
                [3],
            ],
        ),
        (
            "unitQuantityPerDose",
            [
                ("1.5", 1.5),
                (2, 2.0),
                (" -.5e1\n", -5.0),
                (1e-7, 1e-7),
                ("", None),
                ("null", None),
            ],
            ["1,5", "1.5d", " NaN", "+INF", "NULL", "inf", ".", False, {}],
        ),
    ],
)
def test_coerces_and_validates_numeric_drug_fields(spark, key, accepted, refused):
    values = [value for value, _ in accepted] + refused
    payloads = [dispensation(dispensedDrugs=[{key: value}]) for value in values]
    decoded_df = decode_dispensations(feed(spark, payloads))
    expected_statuses = ["ok"] * len(accepted) + ["parse_error"] * len(refused)
    assert [
        row.status for row in collect_sorted_by_offset(decoded_df)
    ] == expected_statuses
    parsed_values = [
        row[DRUG_FIELDS[key].name]
        for row in collect_sorted_by_offset(drug_lines(decoded_df))
    ]
    assert parsed_values == [expected for _, expected in accepted]


def test_double_overflow_gives_infinite_dose_but_quantity_parse_error(spark):
    lines = ['{"unitQuantityPerDose":-1e999},null', '{"quantityDispensed":1e999}']
    payloads = [f'{{"msh":{{}},"dispensedDrugs":[{line}]}}' for line in lines]
    dose_row, quantity_row = collect_sorted_by_offset(
        decode_dispensations(feed(spark, payloads))
    )
    assert (dose_row.drugs[0].unit_quantity_per_dose, dose_row.drugs[1]) == (
        float("-inf"),
        None,
    )
    assert quantity_row.status == "parse_error"


def test_parses_nan_and_infinity_dose_strings(spark):
    drugs = [
        {"unitQuantityPerDose": dose}
        for dose in ("NaN", "Infinity", "-Infinity", "-INF")
    ]
    row = decode_dispensations(
        feed(spark, [dispensation(dispensedDrugs=drugs)])
    ).first()
    nan_dose, *infinite_doses = [line.unit_quantity_per_dose for line in row.drugs]
    assert math.isnan(nan_dose) and infinite_doses == [math.inf, -math.inf, -math.inf]


def test_type_mismatch_is_parse_error_even_if_overwritten_by_duplicate_key(spark):
    payloads = [
        '{"msh":"x","msh":{}}',
        '{"msh":{"hmisCode":[],"hmisCode":"A"}}',
        '{"msh":{"hmis\\u0043ode" : {}},"msh":{}}',
        '{"msh":{},"dispensedDrugs":[{"quantityDispensed":"1,5"}],"dispensedDrugs":null}',
        '{"msh":{"hmisCode":1,"hmisCode":"A"},"other":{"hmisCode":[]}}',
    ]
    statuses = [
        row.status
        for row in collect_sorted_by_offset(decode_dispensations(feed(spark, payloads)))
    ]
    assert statuses == ["parse_error"] * 4 + ["ok"]


def test_extra_fields_preserve_precision_special_characters_and_long_keys(spark):
    numbers = "1e400, 1e-400, 9007199254740993.0, -0.10"
    nested = '{"#1": [%s, "#2", "~", "a\\":"], "~k": {"1": true}}' % numbers
    values = dict(zip("abcd", numbers.split(", ")), nested=nested) | {
        "k" * 50_000: '"#3"'
    }
    payload = (
        "{" + ",".join(f'"{key}" : {value}' for key, value in values.items()) + "} 1"
    )
    fields = extract_extra_fields(feed(spark, [payload])).collect()
    assert {
        row.field_name: json.loads(row.value_json, parse_float=Decimal)
        for row in fields
    } == {key: json.loads(value, parse_float=Decimal) for key, value in values.items()}
    assert Counter(row.json_type for row in fields) == {
        "number": 4,
        "object": 1,
        "string": 1,
    }


def test_extracting_body_keys_does_not_change_decoded_headers(spark):
    messages_df = feed(
        spark,
        [
            row["msg_value"]
            for row in generate_edge_case_tables(seed=3)["prescriptions"]
        ],
    )
    assert_same_rows(
        decode_headers(messages_df, "patientGuid"), decode_headers(messages_df)
    )


def test_large_message_is_fully_parsed(spark):
    valid_json = json.dumps({"notes": "x" * 2_000_000, "msh": {"hmisCode": "A"}})
    decoded_df = decode_headers(feed(spark, [valid_json, valid_json[:-1]])).drop(
        "msg_value"
    )
    assert [
        (row.status, row.hmis_code) for row in collect_sorted_by_offset(decoded_df)
    ] == [
        ("ok", "A"),
        ("parse_error", None),
    ]


def test_deeply_nested_json_does_not_fail_job(spark):
    def make_nested_message(depth):
        return (
            make_message(message_id="[1]")[:-1]
            + ',"x":'
            + '{"y":' * depth
            + "1"
            + "}" * (depth + 1)
        )

    rows = collect_sorted_by_offset(
        decode_headers(
            feed(spark, [make_nested_message(900), make_nested_message(100_000)])
        )
    )
    assert [row.status for row in rows] == ["ok", "parse_error"]


def test_unpaired_surrogate_is_replaced_with_question_mark(spark):
    payload = (
        r'{"whole":"\uD83D\ude00","half":"\ude00\ud83d\n\ud83d\ude00","none":"\\ud83d"}'
    )
    fields_df = extract_extra_fields(feed(spark, [payload])).select(
        "field_name", "string_value"
    )
    assert dict(fields_df.collect()) == {
        "whole": "😀",
        "half": "??\n😀",
        "none": r"\ud83d",
    }


def test_reports_all_type_errors_without_descending_into_invalid_values(spark):
    payloads = [
        dispensation(
            code=["x"],
            clinician={},
            dispensedDrugs=[
                drug(quantity="a"),
                drug(quantity="b"),
                drug(quantity=3e9),
                7,
                None,
            ],
        ),
        '{"msh":true,"dispensedDrugs":{"medicationId":[]},"unknown":[]}',
        "[1]",
        '{"clinician":[]',
    ]
    errors_df = find_dispensation_type_errors(feed(spark, payloads)).select(
        "msg_offset", "field_path", "found_type"
    )
    assert sorted(errors_df.collect()) == [
        (0, "clinician", "object"),
        (0, "dispensedDrugs[]", "number"),
        (0, "dispensedDrugs[].quantityDispensed", "number"),
        (0, "dispensedDrugs[].quantityDispensed", "string"),
        (0, "msh.hmisCode", "array"),
        (1, "dispensedDrugs", "object"),
        (1, "msh", "boolean"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_extra_fields_match_reference(spark, request, tables):
    def canonicalize_json(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    messages_df = scan_feeds(spark, data_dir, *ROUTED_FEEDS).select(
        *POSITION_COLUMNS, "msg_value"
    )
    for *position, payload in messages_df.collect():
        if plain.header(payload)[0] in ("ok", "missing_header"):
            for key, value in (plain.parse_first_json_value(payload) or {}).items():
                string_value = value if isinstance(value, str) else None
                json_type = plain.TYPE_NAMES[type(value)]
                expected[
                    *position,
                    key,
                    json_type,
                    string_value,
                    canonicalize_json(json.dumps(value)),
                ] += (
                    key != "msh"
                )
    fields = capture_extra_fields(spark, data_dir).collect()
    assert (
        Counter((*row[:-1], canonicalize_json(row.value_json)) for row in fields)
        == expected
    )
