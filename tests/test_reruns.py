"""Idempotency tests for jobs that append to an existing output."""

import pytest

from clinicrelay.operators.ledger import build_ledger_entries
from clinicrelay.plans.catalog import discover_jobs
from clinicrelay.plans.destinations import redirect_closed_facilities
from clinicrelay.plans.inputs import read_dispensation_feed
from clinicrelay.plans.ledger import backfill_stale_dispensations, dispensation_ledger
from clinicrelay.plans.service import run_service
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.messages import dispensation, make_message, make_record, records
from tests.support.tables import append_parquet_file, write_tables


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_ledger_persists_drug_lines_idempotently(spark, awkward_dir, output):
    for _ in range(2):
        dispensation_ledger(spark, awkward_dir, output)
    stored_df = KeyedTable(spark, output, ["message_id"]).read()
    assert_same_rows(
        stored_df, build_ledger_entries(read_dispensation_feed(spark, awkward_dir))
    )

    for report_job in map(
        discover_jobs().get, ["monthly_drug_consumption", "patients_in_care"]
    ):
        ledger_report_df = report_job(spark, "no feeds here", ledger_dir=output)
        assert "from_json" not in get_physical_plan(ledger_report_df)
        assert_same_rows(ledger_report_df, report_job(spark, awkward_dir))


@pytest.mark.parametrize("files", [1, 4])
@pytest.mark.parametrize("in_place", [False, True])
def test_replay_resumes_regardless_of_file_layout(
    spark, tmp_path, output, files, in_place
):
    data_dir = write_tables(
        tmp_path, files, dispensations=records([dispensation()] * 8)
    )
    for _ in range(2):
        assert (
            discover_jobs()["stream_eligible"](
                spark, data_dir, output, in_place
            ).count()
            == 8
        )


def test_backfill_inserts_each_missing_id_once(spark, tmp_path, output):
    stale_ts = "2024-02-27 09:30:00"
    messages = [
        dispensation(message_id="also-on-time", time=stale_ts),
        dispensation(message_id="also-on-time"),
        dispensation(message_id="late", time=stale_ts),
        dispensation(message_id="late", time=stale_ts),
        dispensation(message_id="no-drugs", time=stale_ts, dispensedDrugs=[]),
    ]
    data_dir = write_tables(tmp_path, dispensations=records(messages))
    for _ in range(2):
        backfilled_df = backfill_stale_dispensations(spark, data_dir, output)
        assert backfilled_df.select(
            "message_id", "msg_offset", "age_hours"
        ).collect() == [("late", 2, 50)]
        prime_df = TopicFolders(output).read(spark)
        assert sorted(row.msg_offset for row in prime_df.collect()) == [1, 2]


def test_redirects_closed_facility_messages_unchanged_exactly_once(
    spark, tmp_path, output
):
    successors = {
        "a/1": "b",
        "b": "c 1",
        "c 1": None,
        "loop": "loop",
        "lost": "nowhere",
    }
    messages = [make_message(code) for code in ("a 1", "b", "c 1", "loop", "lost")]
    data_dir = write_tables(
        tmp_path,
        prescriptions=records(messages) + records(messages[:1]),
        facilities=[
            {"hmis_code": code, "successor_code": successor}
            for code, successor in successors.items()
        ],
    )
    for _ in range(2):
        redirect_closed_facilities(spark, data_dir, output)
        written_df = (
            TopicFolders(output).read(spark).select("topic", "msg_key", "msg_value")
        )
        assert sorted(written_df.collect()) == [
            ("h-c_1_m-PR", "h-c_1_m-PR", message)
            for message in (messages[0], messages[0], messages[1])
        ]


def test_service_resumes_both_streams(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "tables")
    for offset in (1, 2):
        for topic in ("prescriptions", "dispensations"):
            new_records = [make_record(offset, dispensation(), topic)]
            append_parquet_file(tmp_path / "tables" / f"{topic}.parquet", new_records)
        traffic_df = run_service(spark, data_dir, output).select("topic", "messages")
        assert dict(traffic_df.collect()) == {
            "h-5001_m-PR": offset,
            "dispensations-prime": offset,
        }
