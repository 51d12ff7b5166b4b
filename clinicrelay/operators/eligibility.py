"""Select the dispensations eligible for the prime output: recent ones with a medication ID.

All stages are shuffle-free and support streaming. The clock is a parameter so that a replay can
reproduce the results of the live run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.text import is_blank
from clinicrelay.functions.times import hours_interval, parse_header_time
from clinicrelay.operators.decoding import (
    decode_dispensations,
    with_column_computed_once,
)
from clinicrelay.schemas import DELIVERY_COLUMNS
from clinicrelay.session import built_once

PRIME_TOPIC = "dispensations-prime"
MAX_AGE_HOURS = 24

# Drop reasons in validation order. Only the first failure is reported.
DROP_REASONS = (
    "parse_error",
    "missing_header",
    "missing_timestamp",
    "bad_timestamp",
    "stale",
    "no_drugs",
    "null_drug",
    "no_medication_id",
)

_RAW_HEADER_DATE_PATTERN = r'"timestamp"\s*+:\s*+"[^"\d]*+(\d{4}-\d\d-\d\d)'
_RAW_HEADER_TIME_PATTERN = r'"timestamp"\s*+:\s*+"([^"]*+)'
_ESCAPED_ASCII_PATTERN = r"\\u00[0-7]"


def wall_clock() -> Column:
    """Return the current time in the session time zone. Streams evaluate it per micro-batch."""
    return F.localtimestamp()


def arrival_clock() -> Column:
    """Return the time at which the broker received each message."""
    return F.col("received_at")


def with_message_time(decoded: DataFrame) -> DataFrame:
    """Add ``message_time``: the parsed header time, or null if it is missing or malformed."""
    return with_column_computed_once(decoded, "message_time", _parse_message_time())


def timestamp_error_reason() -> Column:
    """Return the reason a decoded message has no ``message_time``, or null if it has one."""
    reason = F.when(is_blank("header_timestamp"), "missing_timestamp").otherwise(
        "bad_timestamp"
    )
    return F.when(F.isnull("message_time"), reason)


def is_stale(clock: Column, max_age_hours: Column | int = MAX_AGE_HOURS) -> Column:
    """Check whether ``message_time`` is strictly before the cutoff. Future times are not stale."""
    return F.col("message_time") < clock - hours_interval(max_age_hours)


def prefilter_fresh(
    messages: DataFrame, clock: Column, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Drop messages that cannot be fresh at ``clock``, without parsing their JSON.

    Most archived messages are old, and a regex search is far cheaper than parsing. A fresh message
    has a timestamp key dated at most one day before the cutoff, since 24:00:00 rolls over to the
    next day. Only an escaped ASCII character could prevent a match, so payloads with one are kept.
    """
    dates = F.regexp_extract_all("msg_value", F.lit(_RAW_HEADER_DATE_PATTERN))
    min_date = F.date_sub(F.to_date(clock - hours_interval(max_age_hours)), 1).cast(
        "string"
    )
    has_escaped_ascii = F.col("msg_value").rlike(_ESCAPED_ASCII_PATTERN)
    return messages.where((F.array_max(dates) >= min_date) | has_escaped_ascii)


def prefilter_stale(
    messages: DataFrame, clock: Column, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Drop messages that cannot be stale at ``clock``, without parsing their JSON.

    A message is dropped if every timestamp key, including the header's, is within the age limit.
    As in :func:`prefilter_fresh`, payloads with an escaped ASCII character are kept.
    """

    def is_stale_or_invalid(time: Column) -> Column:
        return F.coalesce(
            parse_header_time(time) < clock - hours_interval(max_age_hours), F.lit(True)
        )

    timestamps = F.regexp_extract_all("msg_value", F.lit(_RAW_HEADER_TIME_PATTERN))
    has_escaped_ascii = F.col("msg_value").rlike(_ESCAPED_ASCII_PATTERN)
    return messages.where(F.exists(timestamps, is_stale_or_invalid) | has_escaped_ascii)


def has_drugs() -> Column:
    """Check whether ``drugs`` has at least one element, even a null one. Never returns null."""
    return F.zeroifnull(F.array_size("drugs")) > 0


def drug_error_reason() -> Column:
    """Return the reason the ``drugs`` array fails validation, or null if it passes.

    Elements are checked in order up to the first non-blank medication ID, so a null element is an
    error only if it comes before that.
    """
    candidates = F.filter(
        "drugs", lambda drug: drug.isNull() | ~is_blank(drug["medication_id"])
    )
    reasons = F.transform(candidates, lambda drug: F.when(drug.isNull(), "null_drug"))
    first_reason = F.array_append(reasons, "no_medication_id")[0]
    return F.when(has_drugs(), first_reason).otherwise("no_drugs")


def validate_dispensations(messages: DataFrame) -> DataFrame:
    """Decode dispensations and run the checks that do not depend on the clock.

    Adds ``message_time``, ``header_fault`` (why ``message_time`` is null) and ``drug_fault``.
    """
    return with_message_time(decode_dispensations(messages)).withColumns(
        _build_validation_columns()
    )


def drop_reason(clock: Column, max_age_hours: Column | int = MAX_AGE_HOURS) -> Column:
    """Return the first check a validated dispensation fails at ``clock``, or null if all pass."""
    return F.coalesce(
        "header_fault", F.when(is_stale(clock, max_age_hours), "stale"), "drug_fault"
    )


def classify(
    messages: DataFrame, clock: Column | None = None, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Validate dispensations and add their drop ``reason`` at ``clock`` (default: wall clock)."""
    reason = drop_reason(wall_clock() if clock is None else clock, max_age_hours)
    return validate_dispensations(messages).withColumn("reason", reason)


def filter_eligible_on_arrival(messages: DataFrame) -> DataFrame:
    """Return the decoded dispensations that passed all checks at arrival time."""
    return classify(messages, arrival_clock()).where(F.isnull("reason"))


def forward_eligible(
    classified: DataFrame, prime_topic: str = PRIME_TOPIC
) -> DataFrame:
    """Build deliveries for eligible dispensations, preserving key, value and headers.

    Ineligible dispensations are dropped, not dead-lettered.
    """
    return to_prime(classified.where(F.isnull("reason")), prime_topic).select(
        *DELIVERY_COLUMNS
    )


def to_prime(dispensations: DataFrame, prime_topic: str = PRIME_TOPIC) -> DataFrame:
    """Set ``topic`` to the prime topic and ``reason`` to null."""
    null_reason = F.lit(None).cast("string")
    return dispensations.withColumns(
        {"topic": F.lit(prime_topic), "reason": null_reason}
    )


@built_once
def _parse_message_time() -> Column:
    return parse_header_time("header_timestamp")


@built_once
def _build_validation_columns() -> dict[str, Column]:
    return {
        "header_fault": F.when(F.col("status") != "ok", F.col("status")).otherwise(
            timestamp_error_reason()
        ),
        "drug_fault": drug_error_reason(),
    }
