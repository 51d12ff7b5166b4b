"""Reconcile prescriptions with dispensations, and dispensations with acknowledgements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.functions.json import json_elements, json_fields, non_blank_string
from clinicrelay.functions.text import is_blank
from clinicrelay.operators.eligibility import filter_eligible_on_arrival
from clinicrelay.operators.ledger import distinct_medication_ids
from clinicrelay.operators.routing import routed_messages, extract_routed_body_fields
from clinicrelay.schemas import ARRIVAL_ORDER


def deduplicate_prescriptions(messages: DataFrame) -> DataFrame:
    """Return the earliest routed message per prescription, with its prescribed ``medications``."""
    raw_ids = F.transform(
        json_elements(F.col("body.prescribedDrugs")),
        lambda drug: json_fields(drug, ["medicationId"])["medicationId"],
    )
    medication_ids = F.array_distinct(
        F.array_compact(F.transform(raw_ids, non_blank_string))
    )
    routed = routed_messages(messages, "prescriptionUuid", "prescribedDrugs")
    prescriptions = routed.select(
        non_blank_string(F.col("body.prescriptionUuid")).alias("prescription_uuid"),
        "topic",
        *ARRIVAL_ORDER,
        F.coalesce(medication_ids, F.array()).alias("medications"),
    )
    prescriptions_with_id = prescriptions.where(F.isnotnull("prescription_uuid"))
    return first_row_per_key(
        prescriptions_with_id, ["prescription_uuid"], ARRIVAL_ORDER
    )


def compute_fulfilment(prescriptions: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each prescription's ledger entries and how many of its medications were dispensed.

    Both inputs are exploded to (prescription, medication) rows, unioned and aggregated. With no
    join or per-prescription list, any number of refills is pre-aggregated before the shuffle.
    """

    def explode_medications(medications: Column) -> Column:
        """Explode to one row per medication, plus a message-level row with a null medication."""
        null_sentinel = F.lit(None).cast("string")
        return F.explode(F.array_append(medications, null_sentinel)).alias(
            "medication_id"
        )

    prescribed = deduplicate_prescriptions(prescriptions).select(
        "prescription_uuid",
        explode_medications(F.col("medications")),
        "topic",
        F.col("received_at").alias("prescribed_at"),
    )
    dispensed = entries.where(F.isnotnull("prescription_uuid")).select(
        "prescription_uuid",
        explode_medications(distinct_medication_ids()),
        F.col("received_at").alias("dispensed_at"),
    )
    is_prescribed = F.isnotnull("medication_id") & F.isnotnull("prescribed_at")
    status = (
        F.when(F.col("dispensations") == 0, "unfilled")
        .when(
            F.col("medications_dispensed") < F.col("medications_prescribed"), "partial"
        )
        .otherwise("filled")
    )
    return (
        prescribed.unionByName(dispensed, allowMissingColumns=True)
        .groupBy("prescription_uuid", "medication_id")
        .agg(
            F.max("topic").alias("topic"),
            F.max("prescribed_at").alias("prescribed_at"),
            F.count("dispensed_at").alias("entries"),
            F.min("dispensed_at").alias("dispensed_at"),
        )
        .groupBy("prescription_uuid")
        .agg(
            F.max("topic").alias("topic"),
            F.max("prescribed_at").alias("prescribed_at"),
            F.count_if(is_prescribed).alias("medications_prescribed"),
            F.max("entries").alias("dispensations"),
            F.min("dispensed_at").alias("first_dispensed_at"),
            F.count_if(is_prescribed & (F.col("entries") > 0)).alias(
                "medications_dispensed"
            ),
        )
        .where(F.isnotnull("topic"))
        .withColumn("status", status)
    )


def acknowledgements(messages: DataFrame) -> DataFrame:
    """Return routed acknowledgements with the original ``message_id`` and their ``status``."""
    columns_by_key = {"originalMessageId": "message_id", "status": "status"}
    return (
        extract_routed_body_fields(messages, columns_by_key)
        .where(F.isnotnull("message_id"))
        .select(*ARRIVAL_ORDER, "message_id", "status")
    )


def filter_expecting_ack(dispensations: DataFrame) -> DataFrame:
    """Return forwarded dispensations with a ``message_id`` an acknowledgement can reference."""
    return (
        filter_eligible_on_arrival(dispensations)
        .where(~is_blank("message_id"))
        .select(*ARRIVAL_ORDER, "message_id")
    )


def reconcile_acks(dispensations: DataFrame, acks: DataFrame) -> DataFrame:
    """Label each message id as answered, unanswered or unexpected (acknowledged, not forwarded).

    Both sides are aggregated to one row per id first, so placeholder ids cannot cause join fan-out.
    """
    forwarded = (
        filter_expecting_ack(dispensations)
        .groupBy("message_id")
        .agg(F.min("received_at").alias("forwarded_at"))
    )
    ack_summary = (
        acknowledgements(acks)
        .distinct()
        .groupBy("message_id")
        .agg(
            F.min("received_at").alias("first_ack_at"),
            F.count("*").alias("acks"),
            F.max_by("status", F.struct(*ARRIVAL_ORDER)).alias("last_status"),
        )
    )
    outcome = (
        F.when(F.isnull("first_ack_at"), "unanswered")
        .when(F.isnull("forwarded_at"), "unexpected")
        .otherwise("answered")
    )
    return forwarded.join(ack_summary, "message_id", "full").select(
        "message_id",
        outcome.alias("outcome"),
        "forwarded_at",
        "first_ack_at",
        F.zeroifnull("acks").alias("acks"),
        "last_status",
    )
