"""Schemas for the broker envelope, its JSON payload and outgoing deliveries."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_RECORD_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, received_at TIMESTAMP_NTZ, msg_key STRING, "
    "msg_value STRING, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)

# A stored copy of a broker feed. Readers rename its topic column to source_topic, so that
# topic means the destination everywhere else in the library.
STORED_FEED_SCHEMA = f"topic STRING, {_RECORD_SCHEMA}"
ENVELOPE_SCHEMA = f"source_topic STRING, {_RECORD_SCHEMA}"

# An outgoing message. The reason is set on dead letters only.
DELIVERY_SCHEMA = f"{ENVELOPE_SCHEMA}, message_id STRING, reason STRING, topic STRING"
# In topic folders, a stream may add its run number. A repair job adds its name, and either the
# outcome of a dead letter or the age of a late dispensation.
STORED_DELIVERY_SCHEMA = f"{DELIVERY_SCHEMA}, run_number INT, delivered_by STRING, outcome STRING, age_hours BIGINT"

# The service's input archive and the trace of its decisions. A feed is the name of a stored table.
ARCHIVED_MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, feed STRING, received_on DATE"
TRACE_EVENT_SCHEMA = (
    "source_topic STRING, msg_partition INT, msg_offset BIGINT, received_at TIMESTAMP_NTZ, "
    "event STRING, reason STRING, breakage STRING, message_id STRING, raw_code STRING, "
    "code STRING, month_start DATE"
)

# A position uniquely identifies a record. Stored data may contain exact duplicates of a record.
POSITION_COLUMNS = ("source_topic", "msg_partition", "msg_offset")
ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS)
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "received_at", "msg_key", "msg_value", "headers")
DELIVERY_COLUMNS = (*ENVELOPE_COLUMNS, "message_id", "reason", "topic")

FACILITIES_SCHEMA = (
    "hmis_code STRING, mfl_code STRING, facility_name STRING, facility_type STRING, "
    "district STRING, province STRING, successor_code STRING"
)
MEDICATIONS_SCHEMA = (
    "medication_id STRING, msl_drug_id STRING, drug_name STRING, drug_class STRING, "
    "dose_strength STRING, unit_of_measurement STRING"
)

# Mappings from the senders' JSON keys to the decoded columns.
HEADER_FIELDS = {
    "timestamp": "header_timestamp",
    "sendingApplication": "sending_application",
    "receivingApplication": "receiving_application",
    "messageId": "message_id",
    "hmisCode": "hmis_code",
    "mflCode": "mfl_code",
    "messageType": "message_type",
}
DISPENSATION_FIELDS = {
    "patientGuid": "patient_guid",
    "artNumber": "art_number",
    "hmisCode": "body_hmis_code",
    "nextVisitDate": "next_visit_date",
    "transactionTime": "transaction_time",
    "dispensationDate": "dispensation_date",
    "clinician": "clinician",
    "clinicianId": "clinician_id",
    "prescriptionUuid": "prescription_uuid",
}
DRUG_FIELDS = {
    "mslDrugId": StructField("msl_drug_id", StringType()),
    "quantityDispensed": StructField("quantity_dispensed", IntegerType()),
    "doseStrength": StructField("dose_strength", StringType()),
    "unitQuantityPerDose": StructField("unit_quantity_per_dose", DoubleType()),
    "frequency": StructField("frequency", StringType()),
    "unitOfMeasurement": StructField("unit_of_measurement", StringType()),
    "medicationId": StructField("medication_id", StringType()),
}
HEADER_KEY = "msh"
DRUGS_KEY = "dispensedDrugs"


def _build_string_fields(keys: Iterable[str]) -> list[StructField]:
    return [StructField(key, StringType()) for key in keys]


_HEADER_STRUCT_FIELD = StructField(
    HEADER_KEY, StructType(_build_string_fields(HEADER_FIELDS))
)
_DRUG_SCHEMA = StructType(
    [StructField(key, field.dataType) for key, field in DRUG_FIELDS.items()]
)

ROUTED_MESSAGE_SCHEMA = StructType([_HEADER_STRUCT_FIELD])
DISPENSATION_MESSAGE_SCHEMA = StructType(
    [
        _HEADER_STRUCT_FIELD,
        *_build_string_fields(DISPENSATION_FIELDS),
        StructField(DRUGS_KEY, ArrayType(_DRUG_SCHEMA)),
    ]
)
DECODED_DRUGS_TYPE = ArrayType(StructType(list(DRUG_FIELDS.values())))
