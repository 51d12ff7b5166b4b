"""Tests for service tracing, archiving, repairs and retention. Malformed messages are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from clinicrelay.operators import facilities
from clinicrelay.operators.ledger import sound_dispensations
from clinicrelay.operators.repairs import run_repairs
from clinicrelay.plans import (
    audits,
    dead_letters,
    destinations,
    eligibility,
    ledger,
    routing,
    service,
)
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import (
    ALL_FEEDS,
    DEAD_LETTER_BACKLOG,
    DISPENSATIONS,
    read_facilities,
    scan_feeds,
)
from tests.support.compare import assert_same_rows
from tests.support.messages import (
    NOON,
    dispensation,
    make_dead_letter,
    make_message,
    make_record,
    records,
)
from tests.support.tables import append_parquet_file, write_tables

MAY = datetime(2023, 5, 1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def data_dir(tmp_path):
    def make_records_across_restart(topic, before_restart, after_restart):
        later_records = [
            make_record(10 + offset, message, topic)
            for offset, message in enumerate(after_restart)
        ]
        return (
            records(before_restart, topic=topic, received_at=MAY)
            + later_records
            + later_records[:1]
        )

    return write_tables(
        tmp_path / "tables",
        prescriptions=make_records_across_restart(
            "dfz-prescriptions",
            [make_message(" old "), "{'a'}"],
            [make_message("old"), make_message("9 " * 200)],
        ),
        patient_profiles=[
            make_record(0, None, "patient-profiles", headers=[("k", b"\xff")])
        ],
        dispensations=make_records_across_restart(
            "dispensations",
            [dispensation(message_id="late", time=MAY - timedelta(2))],
            [
                dispensation(),
                dispensation(clinician=[]),
                dispensation("B", "late", MAY),
            ],
        ),
        dead_letter_backlog=records(
            [make_dead_letter("Old", make_message("old")), "ping"], topic="dead-letter"
        ),
        facilities=[
            {"hmis_code": "old", "successor_code": "new"},
            {"hmis_code": "new"},
        ],
    )


def test_trace_matches_batch_rejects_and_cleaned_codes(spark, data_dir, output):
    for _ in range(2):
        trace_df = service.stream_service_trace(spark, data_dir, output)
    expected_by_event = {
        "dropped": eligibility.classify_dispensations(spark, data_dir).where(
            "reason IS NOT NULL"
        ),
        "dead_lettered": routing.build_dead_letters(spark, data_dir).select(
            *POSITION_COLUMNS, "reason"
        ),
        "code_cleaned": audits.audit_cleaned_codes(spark, data_dir).drop("is_routed"),
    }
    for event, expected_df in expected_by_event.items():
        assert_same_rows(trace_df.where(trace_df.event == event), expected_df)
    assert Counter(trace_df.select("reason", "breakage", "message_id").collect()) == {
        (None, None, "m1"): 2,
        ("invalid_destination", None, "m1"): 1,
        ("empty_message", None, None): 1,
        ("parse_error", "single_quotes", None): 1,
        ("parse_error", "mistyped_field", None): 1,
        ("stale", None, "late"): 2,
    }
    assert TopicFolders(output).read(spark).count() == 8


def test_archive_matches_each_feed_table(spark, data_dir, output):
    assert service.stream_feed_archive(spark, data_dir, output).count() == 11
    for table in ALL_FEEDS:
        archived_df = scan_feeds(spark, f"{output}/_records/archive", table)
        assert_same_rows(archived_df, scan_feeds(spark, data_dir, table))


@pytest.fixture
def deliveries(monkeypatch):
    """Spy on ``TopicFolders.append``, recording ``(is_cached, input_files)`` for each batch."""
    calls, original_append = [], TopicFolders.append

    def spy_append(folders, df, batch=None):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        input_files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        calls.append(("InMemoryRelation" in plan, input_files))
        original_append(folders, df, batch)

    monkeypatch.setattr(TopicFolders, "append", spy_append)
    return calls


def assert_staged_and_cleaned_up(deliveries):
    assert deliveries
    for is_cached, input_files in deliveries:
        assert not is_cached
        assert input_files and not any(file.exists() for file in input_files)


def test_archived_batch_is_staged_in_files_not_cached(
    spark, data_dir, output, deliveries
):
    assert service.stream_feed_archive(spark, data_dir, output).count() == 11
    assert_staged_and_cleaned_up(deliveries)


def test_traced_batch_is_staged_in_files_not_cached(
    spark, data_dir, output, deliveries
):
    assert service.stream_service_trace(spark, data_dir, output).count() == 8
    assert_staged_and_cleaned_up(deliveries)


def test_repairs_deliver_each_record_once_per_topic(spark, data_dir, output):
    for _ in range(2):
        stored_df = service.repair_live_outputs(spark, data_dir, output)
    deliveries_df = stored_df.select(
        "delivered_by", "topic", "source_topic", "msg_offset"
    )
    assert sorted(deliveries_df.where("delivered_by <> 'service'").collect()) == [
        ("backfill", "dispensations-prime", "dispensations", 0),
        ("redirect", "h-new_m-PR", "dead-letter", 0),
        ("redirect", "h-new_m-PR", "dfz-prescriptions", 0),
        ("redirect", "h-new_m-PR", "dfz-prescriptions", 10),
        ("replay", "h-old_m-PR", "dead-letter", 0),
    ]
    assert stored_df.count() == 13


def test_repairs_prune_unrelated_topic_partitions(spark, data_dir, output):
    service.run_service(spark, data_dir, output)
    unrelated_files = list(Path(output).glob("topic=dead-letter/*.parquet"))
    assert unrelated_files
    for file in unrelated_files:
        # Intentionally corrupt the file so that any scan that opens it fails.
        file.write_bytes(b"not a Parquet file")
    folders = TopicFolders(output)
    dead_letters_df = scan_feeds(spark, data_dir, DEAD_LETTER_BACKLOG)
    dispensations_df = scan_feeds(spark, data_dir, DISPENSATIONS)
    run_repairs(
        folders, dead_letters_df, dispensations_df, read_facilities(spark, data_dir)
    )
    repaired_df = folders.read(spark).where(
        "topic <> 'dead-letter' AND delivered_by IS NOT NULL"
    )
    counts = Counter(row.delivered_by for row in repaired_df.collect())
    assert counts == {"replay": 1, "backfill": 1, "redirect": 3}


def test_successors_are_resolved_once_for_both_repairs(
    spark, data_dir, output, monkeypatch
):
    follow_links_spy = Mock(wraps=facilities.follow_links)
    monkeypatch.setattr(facilities, "follow_links", follow_links_spy)
    assert service.repair_live_outputs(spark, data_dir, output).count() == 13
    assert follow_links_spy.call_count == 1


def test_repairs_skip_parsing_on_time_dispensations(
    spark, data_dir, output, monkeypatch
):
    parse_spy = Mock(wraps=sound_dispensations)
    monkeypatch.setattr("clinicrelay.operators.ledger.sound_dispensations", parse_spy)
    dead_letters_df = scan_feeds(spark, data_dir, DEAD_LETTER_BACKLOG)
    dispensations_df = scan_feeds(spark, data_dir, DISPENSATIONS)
    run_repairs(
        TopicFolders(output),
        dead_letters_df,
        dispensations_df,
        read_facilities(spark, data_dir),
    )
    assert sorted(row.msg_offset for row in parse_spy.call_args.args[0].collect()) == [
        0,
        12,
    ]


def test_standalone_repair_jobs_write_to_service_output(
    spark, data_dir, output, tmp_path
):
    service.run_service(spark, data_dir, output)
    for _ in range(2):
        outcomes_df = dead_letters.replay_dead_letters(spark, data_dir, output).select(
            "outcome"
        )
        assert sorted(outcomes_df.collect()) == [("routed",), ("unreadable",)]
        assert ledger.backfill_stale_dispensations(spark, data_dir, output).count() == 1
        destinations.redirect_closed_facilities(spark, data_dir, output)
    append_parquet_file(
        tmp_path / "tables" / "prescriptions.parquet",
        [make_record(20, make_message("new"))],
    )
    service.run_service(spark, data_dir, output)
    assert Counter(row.topic for row in spark.read.parquet(output).collect()) == {
        "h-old_m-PR": 3 + 1,
        "h-new_m-PR": 3 + 1,
        "dead-letter": 3,
        "dispensations-prime": 2 + 1,
        "quarantine": 1,
    }


def test_expired_messages_are_deleted_and_not_redelivered(spark, tmp_path, output):
    cutoff = datetime(2024, 2, 1) - timedelta(days=90)
    arrivals = [
        ("A", cutoff - timedelta(microseconds=1)),
        ("A", cutoff),
        ("B", MAY),
        ("C", NOON),
    ]
    rows = [
        make_record(offset, make_message(code), received_at=ts)
        for offset, (code, ts) in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, prescriptions=rows)
    message_size = len(make_message("A"))
    assert sorted(service.expire_old_deliveries(spark, data_dir, output).collect()) == [
        ("h-A_m-PR", 1, 1, message_size, cutoff),
        ("h-B_m-PR", 1, 0, 0, None),
        ("h-C_m-PR", 0, 1, message_size, NOON),
    ]
    assert (
        service.expire_old_deliveries(spark, data_dir, output)
        .where("expired > 0")
        .isEmpty()
    )
    assert sorted(row.msg_offset for row in spark.read.parquet(output).collect()) == [
        1,
        3,
    ]


def test_outbox_preserves_headers_timestamp_and_offset_order(spark, tmp_path, output):
    pre_epoch_ts = datetime(1970, 1, 1) - timedelta(microseconds=1)
    headers = [("a", b"\xff"), (None, b"x"), ("a", None), ("b", b"")]
    first_record = make_record(
        5, make_message(), received_at=pre_epoch_ts, headers=headers
    )
    rows = [
        make_record(9, make_message(), received_at=datetime(1970, 1, 1, 0, 0, 0, 7999)),
        first_record,
        first_record,
    ]
    exported_df = service.export_broker_records(
        spark, write_tables(tmp_path, prescriptions=rows), output
    )
    assert sorted(
        exported_df.select("send_order", "msg_offset", "header_list").collect()
    ) == [
        (1, 5, "a=FF,a,b=,source-timestamp=2D31"),
        (2, 5, "a=FF,a,b=,source-timestamp=2D31"),
        (3, 9, "source-timestamp=37"),
    ]
