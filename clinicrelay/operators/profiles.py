"""Patient profiles: latest snapshot, version history and as-of joins to prescriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import (
    first_row_per_key,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from clinicrelay.operators.eligibility import with_message_time
from clinicrelay.operators.routing import extract_routed_body_fields
from clinicrelay.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

# Maps profile body keys to their decoded column names.
PROFILE_FIELDS = {
    "patientGuid": "patient_guid",
    "artNumber": "art_number",
    "sex": "sex",
    "dateOfBirth": "date_of_birth",
    "careStatus": "care_status",
}

# Each facility keeps its own profile of a patient. The last record by CHANGE_ORDER is current.
PROFILE_KEY = ("topic", "patient_guid")
CHANGE_ORDER = ("changed_at", *ARRIVAL_ORDER)


def patient_profiles(messages: DataFrame) -> DataFrame:
    """Return routed profile messages that have a patient id, with body fields as columns."""
    return extract_routed_body_fields(messages, PROFILE_FIELDS).where(
        F.isnotnull("patient_guid")
    )


def get_latest_profiles(messages: DataFrame) -> DataFrame:
    """Return the latest profile per facility and patient, by header time or else arrival time."""
    changes = (
        with_message_time(patient_profiles(messages))
        .withColumn("changed_at", F.coalesce("message_time", "received_at"))
        .select("topic", *PROFILE_FIELDS.values(), *CHANGE_ORDER)
    )
    return first_row_per_key(
        changes, PROFILE_KEY, [F.desc(name) for name in CHANGE_ORDER]
    )


def build_profile_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's facility, ART number and care status."""
    state = F.struct("topic", "art_number", "care_status").alias("state")
    records = (
        patient_profiles(messages)
        .select("patient_guid", *ARRIVAL_ORDER, state)
        .distinct()
    )
    previous = max_before(F.struct(*ARRIVAL_ORDER, "state"))
    changes = (
        with_running_aggregates(
            records, ["patient_guid"], ARRIVAL_ORDER, previous=previous
        )
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    return with_running_aggregates(
        changes,
        ["patient_guid"],
        ARRIVAL_ORDER,
        earlier_versions=sum_before(F.lit(1)),
        valid_to=min_after("received_at"),
    ).select(
        "patient_guid",
        (F.col("earlier_versions") + 1).cast("int").alias("version_number"),
        "state.*",
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )


def join_profiles_as_of(prescriptions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each prescription to its facility's latest profile of the patient as of its arrival.

    The feeds are unioned into one timeline to avoid a many-to-many join between a patient's
    prescriptions and profiles. On equal timestamps, the profile sorts first.
    """
    prescription_events = extract_routed_body_fields(
        prescriptions, {"patientGuid": "patient_guid"}
    ).select(*PROFILE_KEY, *ARRIVAL_ORDER, F.lit(True).alias("is_prescription"))
    profile_events = patient_profiles(profiles).select(
        *PROFILE_KEY,
        *ARRIVAL_ORDER,
        F.lit(False).alias("is_prescription"),
        "care_status",
    )
    timeline = (
        prescription_events.where(F.isnotnull("patient_guid"))
        .unionByName(profile_events, allowMissingColumns=True)
        .distinct()
    )
    is_profile = ~F.col("is_prescription")
    profile_state = (
        F.when(F.isnotnull("known"), "known")
        .when(F.isnotnull("next"), "later")
        .otherwise("never")
    )
    return (
        with_running_aggregates(
            timeline,
            PROFILE_KEY,
            ["received_at", "is_prescription", *POSITION_COLUMNS],
            known=max_before(
                F.when(is_profile, F.struct(*ARRIVAL_ORDER, "care_status"))
            ),
            next=min_after(F.when(is_profile, F.col("received_at"))),
        )
        .where("is_prescription")
        .select(
            *POSITION_COLUMNS,
            *PROFILE_KEY,
            profile_state.alias("profile_state"),
            F.col("known.received_at").alias("profile_received_at"),
            "known.care_status",
        )
    )
