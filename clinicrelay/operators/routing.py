"""Route messages to destination topics. All transforms are shuffle-free and support streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.codes import clean_code, destination_name, is_valid_topic
from clinicrelay.functions.json import non_blank_string
from clinicrelay.functions.letters import error_text, wrap_dead_letter
from clinicrelay.functions.text import is_blank
from clinicrelay.operators.decoding import decode_headers, with_column_computed_once
from clinicrelay.schemas import DELIVERY_COLUMNS, POSITION_COLUMNS

DEAD_LETTER_TOPIC = "dead-letter"

# Rejection reasons for messages that are valid except for their facility code.
CODE_REASONS = ("missing_code", "invalid_code", "invalid_destination")


def decide_routes(messages: DataFrame, *body_keys: str) -> DataFrame:
    """Add the decoded header, the cleaned ``code``, its ``destination`` and a ``reason``.

    The reason is the first check that fails, or null for a routable message. Routing depends only
    on the header's facility code, not on the feed, key or age. For ``body_keys`` see
    :func:`clinicrelay.operators.decoding.decode_headers`.
    """
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(is_blank("hmis_code"), "missing_code")
        .when(F.isnull("code"), "invalid_code")
        .when(~is_valid_topic("destination"), "invalid_destination")
    )
    return (
        with_column_computed_once(
            decode_headers(messages, *body_keys), "code", clean_code("hmis_code")
        )
        .withColumn("destination", destination_name("code"))
        .withColumn("reason", reason)
    )


def routed_messages(messages: DataFrame, *body_keys: str) -> DataFrame:
    """Return the routing decisions for routable messages, with the destination as ``topic``."""
    routed = decide_routes(messages, *body_keys).where(F.isnull("reason"))
    return routed.drop("status", "reason").withColumnRenamed("destination", "topic")


def extract_routed_body_fields(
    messages: DataFrame, columns_by_key: Mapping[str, str]
) -> DataFrame:
    """Extract top-level body fields of routed messages as columns of non-blank strings or nulls."""
    columns = {
        name: non_blank_string(F.col("body")[key])
        for key, name in columns_by_key.items()
    }
    return routed_messages(messages, *columns_by_key).withColumns(columns).drop("body")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the routing decisions for messages that cannot be routed."""
    return decide_routes(messages).where(F.isnotnull("reason"))


def route(messages: DataFrame, dead_letter_topic: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """Route each message unchanged to its facility topic, or wrap it for the dead-letter topic."""
    return build_deliveries(decide_routes(messages), dead_letter_topic)


def build_deliveries(
    decisions: DataFrame, dead_letter_topic: str = DEAD_LETTER_TOPIC
) -> DataFrame:
    """Convert routing decisions into deliveries.

    The new topic is also the key, so a destination's messages stay ordered in one broker partition.
    """
    is_routed = F.isnull("reason")
    topic = F.when(is_routed, F.col("destination")).otherwise(dead_letter_topic)
    value = F.when(is_routed, F.col("msg_value")).otherwise(
        wrap_dead_letter(_build_error_message(), "msg_value")
    )
    deliveries = decisions.withColumns(
        {"topic": topic, "msg_key": topic, "msg_value": value}
    )
    return deliveries.select(*DELIVERY_COLUMNS)


def assign_destination(messages: DataFrame, topic_column: str) -> DataFrame:
    """Set the topic and key of valid messages from ``topic_column`` and clear their ``reason``."""
    topic = F.col(topic_column)
    null_reason = F.lit(None).cast("string")
    return messages.withColumns(
        {"topic": topic, "msg_key": topic, "reason": null_reason}
    )


def drop_null_values(messages: DataFrame) -> DataFrame:
    """Drop messages with a null value, which a compacted topic would treat as tombstones.

    Not needed after :func:`route`, which wraps null messages as dead letters.
    """
    return messages.where(F.isnotnull("msg_value"))


def build_dead_letter_table(messages: DataFrame) -> DataFrame:
    """Return each rejected message's reason, error text, payload and dead-letter envelope."""
    return (
        get_rejected_messages(messages)
        .select(
            *POSITION_COLUMNS,
            "reason",
            _build_error_message().alias("error_text"),
            "msg_value"
        )
        .withColumnRenamed("msg_value", "original")
        .withColumn("letter", wrap_dead_letter("error_text", "original"))
    )


def routing_outcome() -> Column:
    """Return the rejection reason, or ``"routed"`` if there is none."""
    return F.coalesce("reason", F.lit("routed")).alias("outcome")


def _build_error_message() -> Column:
    return error_text(F.col("reason"), F.col("hmis_code"), F.col("destination"))
