import re
from datetime import date, datetime
from functools import partial

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicrelay.functions.codes import (
    clean_code,
    destination_of,
    folded_name,
    is_valid_topic,
)
from clinicrelay.functions.text import is_blank
from clinicrelay.functions.times import (
    hours_between,
    timestamp_ntz_literal,
    parse_header_time,
    parse_leading_date,
    seconds_between,
    time_bucket_start,
    utc_time,
)


def assert_column_function_results(
    spark, column_fn, expected_by_input, input_type="string"
):
    input_df = spark.createDataFrame(
        [(value,) for value in expected_by_input], f"value {input_type}"
    )
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect())
        == expected_by_input
    )


def test_only_control_characters_and_spaces_are_blank(spark):
    cases = {
        None: True,
        "": True,
        " \t\n\x00\x1f": True,
        "\xa0": False,
        "\x7f": False,
        " a": False,
    }
    assert_column_function_results(spark, is_blank, cases)


def test_clean_code_sanitizes_facility_codes(spark):
    cases = {
        "5001": "5001",
        " 5001 ": "5001",
        "50//01": "50_01",
        "50 _ 01": "50_01",
        "50__01": "50_01",
        "._.Ab_._": "Ab",
        "a..b": "a..b",
        "-a-": "-a-",
        "café": "caf",
        "a\U0001f600b": "a_b",
        "a\n": "a",
        "#?!": None,
        "...": None,
        None: None,
    }
    assert_column_function_results(spark, clean_code, cases)


@given(codes=st.lists(st.text("aZ0._- /é\n", max_size=8), min_size=50, max_size=50))
def test_clean_code_is_idempotent_and_safe_for_topic_names(spark, codes):
    raw_df = spark.createDataFrame([(code,) for code in codes], "code string")
    for cleaned, cleaned_twice in raw_df.select(
        clean_code("code"), clean_code(clean_code("code"))
    ).collect():
        assert cleaned == cleaned_twice
        assert cleaned is None or re.fullmatch(
            r"(?![._])(?!.*__)[\w.-]+(?<![._])", cleaned, re.ASCII
        )


def test_topic_names(spark):
    valid = {"a": True, "-a._": True, "a" * 249: True}
    invalid = dict.fromkeys(["a" * 250, "", ".a", "_a", "a b", "a\n", "é", None], False)
    assert_column_function_results(spark, is_valid_topic, valid | invalid)
    assert_column_function_results(
        spark,
        destination_of,
        {" 5/1": "h-5_1_m-PR", "A" * 243: None, "#": None, None: None},
    )
    assert_column_function_results(spark, folded_name, {"h-A..b_m-PR": "h-a__b_m-pr"})


def test_parse_header_time(spark):
    valid = {
        "2024-02-29 12:00:00": datetime(2024, 2, 29, 12),
        "\t\x002024-02-29 12:34:56 \n": datetime(2024, 2, 29, 12, 34, 56),
        "2024-02-31 08:00:00": datetime(2024, 2, 29, 8),
        "2023-02-29 24:00:00": datetime(2023, 3, 1),
        "2024-02-28 24:00:00": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "0001-01-02 00:00:00": datetime(1, 1, 2),
    }
    malformed = [
        "2024-02-29T12:00:00",
        "2024-2-29 12:00:00",
        "2024-02-29  12:00:00",
        "2024-02-29 12:00:00.1",
        "2024-02-29 23:59:60",
        "2024-02-32 00:00:00",
        "2024-02-00 00:00:00",
        "2024-13-01 00:00:00",
        "2024-02-28 24:00:01",
        "0000-01-01 00:00:00",
        "２０２４-02-29 12:00:00",
        "\xa02024-02-29 12:00:00",
        " ",
        None,
    ]
    assert_column_function_results(
        spark, parse_header_time, valid | dict.fromkeys(malformed)
    )


def test_parse_leading_date(spark):
    valid = {"2024-02-29T08:00": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    invalid = [
        "2023-02-29",
        "1899-12-31",
        "2100-01-01",
        " 2024-01-01",
        "2024-1-1",
        "",
        None,
    ]
    assert_column_function_results(
        spark, parse_leading_date, valid | dict.fromkeys(invalid)
    )


def test_durations_are_floored_and_ignore_dst(spark):
    start = timestamp_ntz_literal(datetime(2023, 3, 12, 1))
    before_start = datetime(2023, 3, 12, 0, 59, 59, 999)
    after_start = datetime(2023, 3, 12, 4, 0, 0, 9)
    for duration_fn, expected in ((seconds_between, 10_800), (hours_between, 3)):
        assert_column_function_results(
            spark,
            partial(duration_fn, start),
            {before_start: -1, after_start: expected},
            "timestamp_ntz",
        )


def test_time_buckets_ignore_dst(spark):
    cases = {datetime(2023, 3, 12, 2, 59, 59): datetime(2023, 3, 12, 2, 30)}
    assert_column_function_results(
        spark, lambda time: time_bucket_start(time, 30), cases, "timestamp_ntz"
    )


def test_converts_timestamps_to_utc(spark):
    cases = {
        1699162200000001: datetime(2023, 11, 5, 5, 30, 0, 1),
        1699165800000000: datetime(2023, 11, 5, 6, 30),
    }
    assert_column_function_results(
        spark, lambda micros: utc_time(F.timestamp_micros(micros)), cases, "bigint"
    )
