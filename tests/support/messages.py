"""Builders for test messages. All patients, facilities and drugs in the tests are synthetic."""

import json
from datetime import datetime

NOON = datetime(2024, 2, 29, 12)


def make_message(code="5001", message_id="m1", time=NOON, header=None, **body):
    fields = {
        "timestamp": time and str(time),
        "messageId": message_id,
        "hmisCode": code,
    }
    return json.dumps({"msh": {**fields, **(header or {})}, **body})


def drug(medication="M1", quantity=30, **fields):
    return {"medicationId": medication, "quantityDispensed": quantity, **fields}


def dispensation(code="5001", message_id="d1", time=NOON, **body):
    return make_message(code, message_id, time, **{"dispensedDrugs": [drug()], **body})


def make_dead_letter(error, original):
    return f'{{"error":"{error}","originalMessage":{original}}}'


def make_record(
    offset, value, topic="prescriptions", received_at=NOON, key="site-1", **envelope
):
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "received_at": received_at,
        "msg_key": key,
        "msg_value": value,
        "headers": None,
        **envelope,
    }


def records(values, **envelope):
    return [
        make_record(offset, value, **envelope) for offset, value in enumerate(values)
    ]
