"""Trace which messages the service rejected or modified, and why."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clinicrelay.functions.syntax import WELL_FORMED, find_syntax_error
from clinicrelay.functions.times import month_start
from clinicrelay.functions.validation import find_type_errors
from clinicrelay.operators.decoding import decode_dispensations, decode_headers
from clinicrelay.schemas import (
    DISPENSATION_MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    ROUTED_MESSAGE_SCHEMA,
)
from clinicrelay.session import built_once


def parse_errors(feeds: DataFrame, dispensations: DataFrame) -> DataFrame:
    """Return each unparsable message with its ``breakage``, ``bad_position`` and ``field_path``.

    See :func:`clinicrelay.functions.syntax.find_syntax_error`. ``field_path`` identifies the first
    type mismatch in the message text, and is null for any other kind of error.
    """

    def diagnose_errors(decoded: DataFrame, schema: StructType) -> DataFrame:
        path = F.when(
            F.col("fault.breakage") == WELL_FORMED,
            _first_type_mismatch_path(tuple(schema)),
        )
        return (
            decoded.where(F.col("status") == "parse_error")
            .withColumn("fault", find_syntax_error("msg_value"))
            .select(*POSITION_COLUMNS, "fault.*", path.alias("field_path"))
        )

    return diagnose_errors(decode_headers(feeds), ROUTED_MESSAGE_SCHEMA).union(
        diagnose_errors(
            decode_dispensations(dispensations), DISPENSATION_MESSAGE_SCHEMA
        )
    )


def routing_events(decided: DataFrame) -> DataFrame:
    """Build ``dead_lettered`` and ``code_cleaned`` routing events. A message can produce both."""
    cleaned = decided.where(F.col("code") != F.col("hmis_code"))
    code_events = _build_trace_events(
        cleaned, "code_cleaned", F.col("hmis_code").alias("raw_code"), "code"
    )
    return _build_rejection_events(decided, "dead_lettered").unionByName(
        code_events, allowMissingColumns=True
    )


def dispensation_events(classified: DataFrame) -> DataFrame:
    """Build a ``dropped`` event for each classified dispensation that is not forwarded."""
    return _build_rejection_events(classified, "dropped")


def _build_rejection_events(decisions: DataFrame, event_type: str) -> DataFrame:
    is_parse_error = F.col("reason") == "parse_error"
    syntax_error = find_syntax_error(F.when(is_parse_error, F.col("msg_value")))
    error_kind = F.when(is_parse_error, syntax_error["breakage"]).alias("breakage")
    return _build_trace_events(
        decisions.where(F.isnotnull("reason")), event_type, "reason", error_kind
    )


def _build_trace_events(
    messages: DataFrame, event_type: str, *details: Column | str
) -> DataFrame:
    month = month_start("received_at").alias("month_start")
    return messages.select(
        *POSITION_COLUMNS,
        "received_at",
        F.lit(event_type).alias("event"),
        "message_id",
        *details,
        month
    )


@built_once
def _first_type_mismatch_path(fields: tuple[StructField, ...]) -> Column:
    return F.get(find_type_errors("msg_value", StructType(list(fields))), 0)[
        "field_path"
    ]
