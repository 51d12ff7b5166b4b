"""Stress the parsers and regexes with synthetic messages. No single message may fail a job."""

import pytest

from clinicrelay.plans.catalog import discover_jobs
from tests.support import plain
from tests.support.messages import dispensation, drug, make_dead_letter, records
from tests.support.tables import write_tables

ADVERSARIAL_VALUES = [
    '{"a":1,"\\ud800":2,"\\ud801":3}',
    '[{"a":1,"\\ud800":2}]',
    '{"a":1,"\\\\ud800\\uDC00":2,"\\\\ud800\\uDC01":3}',
    '"\\udc00"',
    "[" * 990 + "]" * 990,
    '{"k":' * 990 + "1" + "}" * 990,
    "1e999999999999",
    "-1e-999999999999",
    "9" * 999,
    "0." + "0" * 900 + "1",
    '"' + "9" * 100_000 + '"',
    '"1' + " " * 100_000 + '1"',
    '"9999-12-31 23:59:59"',
    "{" + ",".join(f'"k{i}":[]' for i in range(5_000)) + "}",
]
MESSAGE_TEMPLATES = [
    dispensation(code="@"),
    dispensation(time="@"),
    dispensation(message_id="[1]", unknown="@"),
    dispensation(patientGuid="@", originalMessageId="@"),
    dispensation(prescriptionUuid="rx", prescribedDrugs=[drug("@"), "@"]),
    dispensation(dispensedDrugs=[drug(quantity="@")]),
    dispensation(dispensedDrugs=[drug(unitQuantityPerDose="@")]),
    '{"msh":1,' + dispensation(patientGuid="@")[1:],
    '"@"',
]
ADVERSARIAL_MESSAGES = [
    template.replace('"@"', value)
    for template in MESSAGE_TEMPLATES
    for value in ADVERSARIAL_VALUES
]


def get_parse_error_offsets(decode):
    return {
        offset
        for offset, payload in enumerate(ADVERSARIAL_MESSAGES)
        if decode(payload)[0] == "parse_error"
    }


@pytest.fixture(scope="module")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        prescriptions=records(ADVERSARIAL_MESSAGES),
        patient_profiles=records(ADVERSARIAL_MESSAGES, topic="patient-profiles"),
        dispensations=records(ADVERSARIAL_MESSAGES, topic="dispensations"),
        dead_letter_backlog=records(
            [make_dead_letter("Error", payload) for payload in ADVERSARIAL_MESSAGES],
            topic="dead-letter",
        ),
    )


@pytest.fixture(scope="module")
def run(spark, hostile_dir):
    return lambda job_name: discover_jobs()[job_name](spark, hostile_dir).collect()


def offsets(rows):
    return {row.msg_offset for row in rows}


def test_parse_errors_match_python_reference_decoders(run):
    decoders = {
        "route_messages": plain.header,
        "classify_dispensations": plain.dispensation,
    }
    for job_name, decode in decoders.items():
        rows = run(job_name)
        assert len(offsets(rows)) == len(ADVERSARIAL_MESSAGES)
        assert offsets(
            row for row in rows if row.reason == "parse_error"
        ) == get_parse_error_offsets(decode)
    error_rows = run("diagnose_parse_errors")
    assert len(error_rows) == 2 * len(get_parse_error_offsets(plain.header)) + len(
        get_parse_error_offsets(plain.dispensation)
    )
    assert all(
        bool(row.field_path) != row.breakage.endswith("_root") for row in error_rows
    )


def test_parseable_messages_retain_extra_fields_and_drug_lines(run):
    all_offsets = set(range(len(ADVERSARIAL_MESSAGES)))
    assert offsets(
        run("capture_extra_fields")
    ) == all_offsets - get_parse_error_offsets(plain.header)
    offsets_with_drugs = {
        offset
        for offset, payload in enumerate(ADVERSARIAL_MESSAGES)
        if plain.dispensation(payload)[1]
    }
    assert offsets(run("decode_drug_lines")) == offsets_with_drugs


def test_reports_account_for_adversarial_messages(run):
    assert sum(row.letters for row in run("dead_letter_patterns")) == len(
        ADVERSARIAL_MESSAGES
    )
    type_error_counts = {
        row[:2]: row.messages for row in run("dispensation_type_faults")
    }
    assert (
        type_error_counts["msh", "number"],
        type_error_counts["msh.hmisCode", "array"],
    ) == (len(ADVERSARIAL_VALUES), 2)
    assert "5001" in {row.facility_code for row in run("arrival_lag_by_facility")}
    assert [
        (row.prescription_uuid, row.status) for row in run("prescription_fulfilment")
    ] == [("rx", "unfilled")]
    assert [row.profile_state for row in run("profile_at_prescription")] == [
        "known"
    ] * 4
