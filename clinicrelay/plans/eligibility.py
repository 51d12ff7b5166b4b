"""Jobs that build the prime output from a stored feed or run individual eligibility checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.functions.text import is_blank
from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators.decoding import decode_dispensations, filter_valid_messages
from clinicrelay.operators.eligibility import (
    MAX_AGE_HOURS,
    arrival_clock,
    classify,
    drug_error_reason,
    forward_eligible,
    has_drugs,
    is_stale,
    prefilter_fresh,
    timestamp_error_reason,
    with_message_time,
)
from clinicrelay.plans.inputs import YEAR_END, read_dispensation_feed
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.storage import resolve_output_folder

PRIME_COLUMNS = (*POSITION_COLUMNS, "topic", "msg_key", "msg_value")


def filter_eligible(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = YEAR_END,
    max_age_hours: int = MAX_AGE_HOURS,
) -> DataFrame:
    """Write dispensations that are fresh at ``as_of`` and have a medication ID to a prime folder.

    Returns the written rows. Keys, values and transport headers are unchanged.
    """
    recent = prefilter_fresh(
        read_dispensation_feed(spark, data_dir),
        timestamp_ntz_literal(as_of),
        max_age_hours,
    )
    return _write_and_read_prime(
        classify(recent, timestamp_ntz_literal(as_of), max_age_hours), output_dir
    )


def sink_prime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the entire prime folder in one batch, evaluating eligibility at arrival time."""
    return _write_and_read_prime(
        classify(read_dispensation_feed(spark, data_dir), arrival_clock()), output_dir
    )


def classify_dispensations(
    spark: SparkSession, data_dir: str, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Return each dispensation's drop reason at arrival time, or null if it was forwarded."""
    classified = classify(
        read_dispensation_feed(spark, data_dir), arrival_clock(), max_age_hours
    )
    return classified.select(*POSITION_COLUMNS, "message_id", "reason")


def require_header_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each parsable dispensation has a header and a header timestamp."""
    return (
        decode_dispensations(read_dispensation_feed(spark, data_dir))
        .where(F.col("status") != "parse_error")
        .select(
            *POSITION_COLUMNS,
            (F.col("status") == "ok").alias("has_header"),
            (~is_blank("header_timestamp")).alias("has_header_time"),
        )
    )


def parse_message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each decoded dispensation's header timestamp, flagging missing or invalid values."""
    return with_message_time(_read_parsable_dispensations(spark, data_dir)).select(
        *POSITION_COLUMNS,
        F.col("header_timestamp").alias("raw_time"),
        F.coalesce(timestamp_error_reason(), F.lit("ok")).alias("status"),
        "message_time",
    )


def filter_fresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = YEAR_END,
    max_age_hours: int = MAX_AGE_HOURS,
) -> DataFrame:
    """Return the dispensations that are fresh at ``as_of``, without validating their drugs."""
    recent = prefilter_fresh(
        read_dispensation_feed(spark, data_dir),
        timestamp_ntz_literal(as_of),
        max_age_hours,
    )
    return (
        with_message_time(decode_dispensations(recent))
        .where(~is_stale(timestamp_ntz_literal(as_of), max_age_hours))
        .select(*POSITION_COLUMNS, "message_id", "message_time")
    )


def require_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each decoded dispensation has a non-empty drug list."""
    return _read_parsable_dispensations(spark, data_dir).select(
        *POSITION_COLUMNS, has_drugs().alias("has_drugs")
    )


def require_medication_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each dispensation with drugs has a medication ID, regardless of its age."""
    return (
        _read_parsable_dispensations(spark, data_dir)
        .where(has_drugs())
        .withColumn("reason", drug_error_reason())
        .select(
            *POSITION_COLUMNS, F.isnull("reason").alias("has_medication_id"), "reason"
        )
    )


def _read_parsable_dispensations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_messages(
        decode_dispensations(read_dispensation_feed(spark, data_dir))
    )


def _write_and_read_prime(classified: DataFrame, output_dir: str | None) -> DataFrame:
    spark = classified.sparkSession
    prime_sink = TopicFolders(
        resolve_output_folder(spark, output_dir, "prime"), fans_out=False
    )
    prime_sink.write(forward_eligible(classified))
    return prime_sink.read(spark).select(*PRIME_COLUMNS)
