from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators.eligibility import (
    DROP_REASONS,
    arrival_clock,
    classify,
    forward_eligible,
    prefilter_fresh,
    prefilter_stale,
)
from clinicrelay.sources.tables import DISPENSATIONS, scan_feeds
from tests.support.compare import assert_same_rows
from tests.support.messages import NOON, dispensation, drug, make_record
from tests.support.tables import collect_sorted_by_offset, make_envelope_df, feed

MIDNIGHT = datetime(2024, 3, 1)


def collect_reasons(messages_df, clock=None, **options):
    return [
        row.reason
        for row in collect_sorted_by_offset(classify(messages_df, clock, **options))
    ]


def test_first_failing_check_determines_drop_reason(spark):
    cases = {
        dispensation(): None,
        dispensation(code=None): None,
        dispensation(time="2024-02-29 00:00:00"): None,
        dispensation(time="2099-01-01 00:00:00"): None,
        dispensation(dispensedDrugs=[{}, drug(7, -1), None]): None,
        None: "parse_error",
        "": "parse_error",
        dispensation(clinician={}): "parse_error",
        "null": "missing_header",
        '{"dispensedDrugs":[]}': "missing_header",
        dispensation(time=" "): "missing_timestamp",
        dispensation(time="2024-02-29T12:00:00"): "bad_timestamp",
        dispensation(time="2024-02-28 23:59:59", dispensedDrugs=[]): "stale",
        dispensation(dispensedDrugs=[]): "no_drugs",
        dispensation(dispensedDrugs=None): "no_drugs",
        dispensation(dispensedDrugs=[{}, None, drug()]): "null_drug",
        dispensation(
            dispensedDrugs=[drug(" "), {"mslDrugId": "D"}]
        ): "no_medication_id",
    }
    assert collect_reasons(feed(spark, cases), timestamp_ntz_literal(MIDNIGHT)) == list(
        cases.values()
    )
    assert tuple(dict.fromkeys(filter(None, cases.values()))) == DROP_REASONS


def test_message_is_stale_one_microsecond_past_max_age(spark):
    cutoff = NOON + timedelta(hours=6)
    arrival_times = [cutoff, cutoff + timedelta(microseconds=1)]
    rows = [
        make_record(offset, dispensation(), received_at=time)
        for offset, time in enumerate(arrival_times)
    ]
    assert collect_reasons(
        make_envelope_df(spark, rows), arrival_clock(), max_age_hours=6
    ) == [None, "stale"]


def test_clock_defaults_to_current_time_in_session_time_zone(spark):
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    now = datetime.now(zone).replace(tzinfo=None, microsecond=0)
    payloads = [dispensation(time=now - timedelta(hours=age)) for age in (23.5, 24.5)]
    assert collect_reasons(feed(spark, payloads)) == [None, "stale"]


def test_key_value_and_headers_are_forwarded_intact(spark):
    headers = [{"key": "trace", "value": b"\x00\xff"}, {"key": "empty", "value": None}]
    payload = dispensation() + " trailing"
    classified_df = classify(
        feed(spark, [payload, "{}"], key=None, headers=headers), arrival_clock()
    )
    [row] = forward_eligible(classified_df, "fresh").collect()
    assert (row.topic, row.msg_key, row.msg_value) == ("fresh", None, payload)
    assert [header.asDict() for header in row.headers] == headers


def test_eligible_set_shrinks_as_clock_advances(spark, awkward_dir):
    messages_df = scan_feeds(spark, awkward_dir, DISPENSATIONS)
    eligible_offsets = [
        set(
            forward_eligible(classify(messages_df, timestamp_ntz_literal(time)))
            .select("msg_offset")
            .collect()
        )
        for time in (datetime(2023, 6, 1), datetime(2024, 1, 1), MIDNIGHT)
    ]
    assert eligible_offsets[0] > eligible_offsets[1] > eligible_offsets[2] > set()


def test_prefilter_fresh_retains_all_fresh_messages(spark):
    valid_payload = dispensation()
    fresh_payloads = [
        dispensation(time="2024-02-28 24:00:00"),
        dispensation(time="2024-02-31 00:00:00"),
        dispensation(time=f"\t {NOON}"),
        dispensation(time=f"\x01{NOON}"),
        dispensation(note={"timestamp": "2001-01-01 00:00:00"}),
        valid_payload.replace(
            '"timestamp":', '"timestamp":"2001-01-01 00:00:00","timestamp"\n:\t'
        ),
        valid_payload.replace("timestamp", "t\\u0069mestamp"),
        valid_payload.replace("2024-", "2024\\u002D"),
    ]
    excluded_payloads = [dispensation(time="2024-02-27 12:00:00", note="µg"), None]
    filtered_df = prefilter_fresh(
        feed(spark, fresh_payloads + excluded_payloads), timestamp_ntz_literal(MIDNIGHT)
    )
    assert collect_reasons(filtered_df, timestamp_ntz_literal(MIDNIGHT)) == [
        None
    ] * len(fresh_payloads)


def test_prefilter_stale_retains_all_stale_messages(spark):
    # The unusual timestamp formats and JSON escapes are synthetic edge cases.
    clock = timestamp_ntz_literal(NOON + timedelta(days=1))
    stale_time = NOON - timedelta(seconds=1)
    stale_payload = dispensation(time=stale_time)
    stale_payloads = [
        stale_payload,
        stale_payload,
        dispensation(time="2024-02-31 00:00:00"),
        dispensation(time="2024-02-28 24:00:00"),
        dispensation(time=f"\t {stale_time}"),
        dispensation(time=f"\x01{stale_time}"),
        dispensation(time=stale_time, message_id=None, note={"timestamp": str(NOON)}),
        stale_payload.replace('"timestamp":', f'"timestamp":"{NOON}","timestamp"\n:\t'),
        stale_payload.replace("timestamp", "t\\u0069mestamp"),
        stale_payload.replace("2024-", "2024\\u002D"),
    ]
    excluded_payloads = [
        dispensation(),
        dispensation(time="2024-02-29 24:00:00"),
        "{}",
        "",
        None,
    ]
    filtered_df = prefilter_stale(
        feed(spark, stale_payloads + excluded_payloads), clock
    )
    assert collect_reasons(filtered_df, clock) == ["stale"] * len(stale_payloads)


def test_stale_messages_match_with_and_without_prefilter(spark, awkward_dir):
    messages_df = scan_feeds(spark, awkward_dir, DISPENSATIONS)
    actual_df, expected_df = (
        classify(df, arrival_clock())
        .where("reason = 'stale'")
        .select(*messages_df.columns)
        for df in (prefilter_stale(messages_df, arrival_clock()), messages_df)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)
