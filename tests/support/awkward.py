"""Generate small tables of edge cases. All data is synthetic and includes deliberate corruption.

IDs, patients and timestamps have low cardinality, so ties, duplicates and boundary cases are common.
The data is skewed: one hot value in each pool accounts for a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.messages import make_dead_letter, make_record

# The last two strings are in code point order; UTF-16 ordering would reverse them.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t\x01",
    "\xa0",
    "a\x00b",
    "a\x00c",
    "{x}",
    "[1]",
    "～",
    "\U0001f600",
]
WRONG_TYPE_VALUES = [{"a": 1}, {}, [], ["x"]]
HMIS_CODES = [
    "5001",
    "5002",
    "50/01",
    "50 01",
    "50.01",
    "Ab",
    "ab",
    "A",
    "7003",
    "7004",
    "7010",
    "9",
]
EDGE_CASE_HMIS_CODES = [
    5001,
    " 5001 ",
    "5091",
    "500123",
    "#?",
    '"',
    "\\",
    "A" * 242,
    "A" * 243,
    "L1",
    True,
]
FACILITIES = [
    ("5001", "11", "North", "East", None),
    ("5002", "11", "North", "East", None),
    ("50/01", "12", "South", "East", None),
    ("50 01", "13", "Hill", None, None),
    ("Ab", None, None, "West", None),
    ("#", "14", "Hill", "West", None),
    ("B" * 243, "15", None, None, None),
    ("7001", " ", "South", "East", "5001"),
    ("7002", "16", "South", "East", "7001"),
    ("7003", "17", "South", "East", "7002"),
    ("7004", None, "South", "East", "7003"),
    ("7004.", None, "South", "East", "5002"),
    ("7010", None, "Hill", "West", "unlisted"),
    ("7011", None, "Hill", "West", "#"),
    ("L1", None, "Hill", "West", "L2"),
    ("L2", None, "Hill", "West", "L1"),
    ("L3", None, "Hill", "West", "L1"),
    ("L4", None, "Hill", "West", "L4"),
]
MEDICATIONS = [
    ("M0", "W0", "Alphavir", "antiviral"),
    ("M1", "W1", "Betacin", "antibiotic"),
    ("M2", "W1", None, "anti.malarial"),
    ("M3", " ", "Deltol", None),
    ("M4", None, "Epsin", "Antiviral"),
]
# Arrival times cluster around the jobs' default dates and New York's DST transitions.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 2, 29),
    datetime(2023, 3, 12, 2),
    datetime(2023, 7, 31, 23, 30),
    datetime(2023, 11, 5, 1),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 7, 12),
]


def generate_edge_case_tables(seed, rows=400):
    generator = _EdgeCaseGenerator(random.Random(seed), rows)
    facility_columns = (
        "hmis_code",
        "mfl_code",
        "district",
        "province",
        "successor_code",
    )
    medication_columns = ("medication_id", "msl_drug_id", "drug_name", "drug_class")
    return {
        "prescriptions": generator.table(
            ["prescriptions", "dfz-prescriptions"], generator.prescription
        ),
        "patient_profiles": generator.table(
            ["patient-profiles", "Patient-Profiles"], generator.profile
        ),
        "dispensation_acks": generator.table(
            ["dispensation-acks", "dfz-dispensation-acks"], generator.ack
        ),
        "dispensations": generator.table(
            ["dispensations", "dfz-dispensations"], generator.dispensation, 3
        ),
        "dead_letter_backlog": generator.table(["dead-letter"], generator.dead_letter),
        "facilities": [dict(zip(facility_columns, row)) for row in FACILITIES],
        "medications": [dict(zip(medication_columns, row)) for row in MEDICATIONS],
    }


class _EdgeCaseGenerator:
    def __init__(self, rng, rows):
        self.rng = rng
        self.rows = rows

    def pick(self, typical_values, edge_cases=EDGE_CASE_STRINGS, odd_share=0.12):
        draw = self.rng.random()
        if draw < odd_share:
            return self.rng.choice(edge_cases)
        return typical_values[0] if draw > 2 / 3 else self.rng.choice(typical_values)

    def field(self, typical_values, edge_cases=()):
        if self.rng.random() < 0.004:
            return self.rng.choice(WRONG_TYPE_VALUES)
        return self.pick(typical_values, [*EDGE_CASE_STRINGS, 7, *edge_cases])

    def numbered(self, prefix, cardinality, edge_cases=()):
        return self.field([f"{prefix}{i}" for i in range(cardinality)], edge_cases)

    def near(self, base_time):
        coarse_steps = [
            timedelta(0),
            timedelta(minutes=30),
            timedelta(hours=24),
            timedelta(hours=72),
        ]
        fine_steps = [
            timedelta(0),
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(seconds=1),
        ]
        rng = self.rng
        shift = rng.choice(coarse_steps) * rng.randint(-2, 2)
        return base_time + shift + rng.choice(fine_steps) * rng.randint(-1, 1)

    def table(self, topics, make_value, scale_factor=1):
        rng, records, offset = self.rng, [], 2**32 - 50
        for _ in range(self.rows * scale_factor):
            offset += self.pick([1], [2, 1000])
            received_at = self.near(self.pick(EDGE_CASE_TIMESTAMPS, odd_share=0))
            is_resend = records and rng.random() < 0.1
            record = make_record(
                offset,
                (
                    rng.choice(records)["msg_value"]
                    if is_resend
                    else make_value(received_at)
                ),
                topic=self.pick(topics[:1], topics),
                received_at=received_at,
                key=self.pick(["s0", "s1", "s2", "S2"], [None, "", "(none)"]),
                msg_partition=self.pick([0], [1, 7]),
                headers=rng.choice([None, [], [{"key": "trace", "value": None}]]),
            )
            records += [record] * self.pick([1], [2, 3], 0.05)
        rng.shuffle(records)
        return records

    def text(self, received_at, body):
        timestamp = str(
            self.pick([received_at, self.near(received_at)], odd_share=0).replace(
                microsecond=0
            )
        )
        malformed_timestamps = [
            f"\t{timestamp} ",
            timestamp.replace(" ", "T"),
            "2024-02-31 24:00:00",
        ]
        header = {
            "timestamp": self.field(
                [timestamp], [*malformed_timestamps, "0001-01-01 00:00:00"] * 3
            ),
            "sendingApplication": self.field(["chart/1", "desk/2"], ["(none)"]),
            "messageId": self.numbered("id", 3 * self.rows),
            "hmisCode": self.field(HMIS_CODES, EDGE_CASE_HMIS_CODES * 2),
            "mflCode": self.field(["11", "12", "13", "14", "15", "16", "99"], [12]),
        }
        rng = self.rng
        valid_json = json.dumps(
            {"msh": header, **body}, ensure_ascii=rng.random() < 0.5
        )
        corrupted_variants = [
            *(
                None,
                "",
                " \n",
                "null",
                " null x",
                "42",
                "[]",
                "{}",
                '{"msh":"x"}',
                '{"msh":null}',
            ),
            valid_json[: rng.randrange(len(valid_json))],
            valid_json + ' junk"}',
            valid_json[:-1] + ",}",
            valid_json[:-1] + ',"x":NaN}',
            valid_json[:-1] + ',"x":1,"x":{"y":1,"y":[2]},"":false}',
            valid_json.replace('"', "'"),
            valid_json.replace('"msh"', '"MSH"'),
            valid_json.replace('"msh"', '"m\\u0073h"'),
            valid_json.replace('"hmisCode"', '"hmisCode":[],"hmisCode"'),
            valid_json.replace('"medicationId"', '"medicationId":"M4","medicationId"'),
            '{"msh":[1],"dispensedDrugs":[1,{"a":1}],' + valid_json[1:],
            json.dumps(valid_json),
            f"[{valid_json}]",
        ]
        return self.pick([valid_json], corrupted_variants)

    def drugs(self, make_drug):
        lines = [
            self.pick([make_drug()], [None, {}], 0.05)
            for _ in range(self.rng.randint(1, 4))
        ]
        return self.pick([lines], [None, [], "x", {}, [7]], 0.05)

    def prescription(self, received_at):
        body = {
            "prescriptionUuid": self.numbered("rx", self.rows // 2),
            "patientGuid": self.numbered("p", 12),
            "prescribedDrugs": self.drugs(
                lambda: {"medicationId": self.numbered("M", 7)}
            ),
            "repeats": self.pick([1, "1", None, 1.5]),
        }
        return self.text(received_at, body)

    def profile(self, received_at):
        body = {
            "patientGuid": self.numbered("p", 12),
            "artNumber": self.numbered("A", 2),
            "careStatus": self.field(["active", "moved"]),
            "sex": self.field(["F", "M"]),
            "dateOfBirth": self.field(["1980-01-01", "1.1.1990"]),
        }
        return self.text(received_at, body)

    def ack(self, received_at):
        body = {
            "originalMessageId": self.numbered("id", 3 * self.rows),
            "status": self.field(["accepted", "rejected"]),
        }
        return self.text(received_at, body)

    def dispensed_drug(self):
        edge_case_quantities = [
            0,
            -5,
            3.7,
            -3.7,
            " 12 ",
            "",
            "+4",
            2**31 - 1,
            None,
            900,
        ] * 4
        return {
            "medicationId": self.numbered("M", 7, [None] * 10),
            "mslDrugId": self.numbered("W", 3),
            "quantityDispensed": self.pick(
                [30, 28, 60, 14], [*edge_case_quantities, "3.7", True, 2**31]
            ),
            "unitQuantityPerDose": self.pick(
                [1.0, 2, 0.5], [0, "1.5", "", None, "1e1"] * 5 + ["1,5"]
            ),
            "frequency": self.field(
                ["daily", " BD ", "tds", "8 Hourly", "\tod", "weekly"]
            ),
        }

    def dispensation(self, received_at):
        rng = self.rng
        dispensation_date = date(2023, 2, 28) + timedelta(
            days=rng.randrange(13) * 30 + rng.randrange(-2, 9)
        )
        next_visit_date = dispensation_date + timedelta(
            days=rng.choice([30, 30, 31, 32, 60, 0, -1])
        )
        edge_case_dates = [
            f"{dispensation_date}T08:00",
            f" {dispensation_date}",
            "2023-02-30",
        ]
        edge_case_dates += ["1899-12-31", "1900-01-01", "2099-12-31"]
        body = {
            "patientGuid": self.numbered("p", self.rows // 4, ["A17"]),
            "artNumber": self.pick(
                [None, self.numbered("A", self.rows)], ["N/A", "0000", "p17"]
            ),
            "dispensationDate": self.field([str(dispensation_date)], edge_case_dates),
            "nextVisitDate": self.field([str(next_visit_date)], edge_case_dates),
            "prescriptionUuid": self.numbered("rx", self.rows // 2),
            "dispensedDrugs": self.drugs(self.dispensed_drug),
        }
        return self.text(received_at, body)

    def dead_letter(self, received_at):
        original = self.profile(received_at)
        errors = [
            "Missing hmisCode",
            "Empty message",
            "Invalid hmisCode: \\",
            "a: b\nat 12",
            "",
        ]
        payload = make_dead_letter(
            self.rng.choice(errors), "null" if original is None else original
        )
        return self.pick(
            [payload],
            [None, "ping", payload[:15], payload + "\n", make_dead_letter('a"b', "1")],
        )
