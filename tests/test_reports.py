"""Boundary tests for reports, with manually calculated expected results."""

from datetime import date, timedelta

from clinicrelay.operators import audits, destinations, feed_health, patients, supply
from clinicrelay.operators.routing import decide_routes
from tests.support.messages import NOON, drug, make_message, make_record
from tests.support.tables import make_envelope_df, make_ledger_df


def make_basket_ledger(spark, medication_lists):
    return make_ledger_df(
        spark, [{"dispensedDrugs": list(map(drug, ids))} for ids in medication_lists]
    )


def test_missed_refill_threshold_is_28_days(spark):
    visits = [
        ("2023-01-01", "2023-01-31", False),
        ("2023-02-28", "2023-03-01", True),
        ("2023-03-30", "2023-03-30", None),
        ("2024-01-02", "2024-02-02", None),
    ]
    payloads = [
        {"patientGuid": "p", "dispensationDate": visit_date, "nextVisitDate": due_date}
        for visit_date, due_date, _ in visits
    ]
    visits_df = patients.build_patient_visits(
        make_ledger_df(spark, payloads), date(2024, 3, 1)
    )
    assert [row.missed for row in sorted(visits_df.collect())] == [
        missed for *_, missed in visits
    ]


def test_reject_spike_must_exceed_three_times_baseline(spark):
    def make_daily_records(topic, days_ago, reject_count):
        messages = [None] * reject_count + [make_message()] * (10 - reject_count)
        return [
            make_record(0, message, topic, NOON - timedelta(days=days_ago))
            for message in messages
        ]

    rows = [
        *make_daily_records("on the limit", 28, 1)
        + make_daily_records("on the limit", 0, 3),
        *make_daily_records("above", 28, 1) + make_daily_records("above", 0, 4),
        *make_daily_records("no baseline", 29, 1)
        + make_daily_records("no baseline", 0, 9),
        *make_daily_records("too few", 1, 0) + make_daily_records("too few", 0, 2),
    ]
    spikes_df = audits.detect_reject_spikes(make_envelope_df(spark, rows)).where(
        "is_spike"
    )
    assert spikes_df.collect() == [("above", NOON.date(), 10, 4, 10, 1, True)]


def test_inactive_period_must_exceed_three_days(spark):
    second_ts = NOON + timedelta(days=3)
    third_ts = second_ts + timedelta(days=3, microseconds=1)
    rows = [
        make_record(0, make_message("A"), received_at=ts)
        for ts in (NOON, second_ts, third_ts)
    ]
    rows.append(
        make_record(1, None, received_at=third_ts + timedelta(hours=100, minutes=59))
    )
    assert sorted(
        destinations.find_inactive_periods(
            decide_routes(make_envelope_df(spark, rows))
        ).collect()
    ) == [
        ("h-A_m-PR", second_ts, third_ts, 72),
        ("h-A_m-PR", third_ts, None, 100),
    ]


def test_finds_single_and_very_large_offset_gaps(spark):
    max_offset = 2**63 - 1
    rows = [make_record(offset, None) for offset in (0, 1, 1, 3, 5, 6, max_offset)]
    gaps_df = feed_health.find_missing_offset_ranges(make_envelope_df(spark, rows))
    expected = [(2, 2, 1), (4, 4, 1), (7, max_offset - 1, max_offset - 7)]
    assert sorted(row[2:5] for row in gaps_df.collect()) == expected


def test_regimen_requires_minimum_support(spark):
    frequent = [["b", "a", "a"]] * 4
    rare = [["c", "d"]] * 3
    ledger_df = make_basket_ledger(
        spark, frequent + rare + [["e"]] * 1993 + [[" "]] * 10
    )
    assert supply.mine_frequent_regimens(ledger_df).collect() == [("a+b", 2, 4, 0.002)]


def test_regimen_requires_more_than_two_baskets(spark):
    assert supply.mine_frequent_regimens(
        make_basket_ledger(spark, [["a", "b"]] * 2)
    ).isEmpty()


def test_mines_large_basket_without_truncation(spark):
    medication_ids = [f"M{i:03d}" for i in range(480)]
    pairs = [
        medication_ids[start : start + 2] for start in range(0, len(medication_ids), 2)
    ]
    regimens_df = supply.mine_frequent_regimens(
        make_basket_ledger(spark, [medication_ids, *pairs, *pairs])
    )
    assert sorted(row[:3] for row in regimens_df.collect()) == [
        ("+".join(ids), 2, 3) for ids in pairs
    ]
