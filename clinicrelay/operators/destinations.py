"""Traffic reports for facility destinations. ``routed`` is the output of ``routed_messages``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import join_lookup
from clinicrelay.algorithms.ordering import (
    max_before,
    sum_before,
    with_running_aggregates,
)
from clinicrelay.functions.codes import folded_name
from clinicrelay.functions.columns import most_frequent
from clinicrelay.functions.text import byte_size
from clinicrelay.functions.times import hours_interval, hours_between
from clinicrelay.operators.eligibility import with_message_time
from clinicrelay.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from clinicrelay.storage import materialize_checkpoint


def summarize_destinations(routed: DataFrame) -> DataFrame:
    """Summarize each destination's traffic and its share of all routed messages."""
    size = byte_size("msg_value")
    destinations = materialize_checkpoint(
        routed.groupBy("topic").agg(
            F.count("*").alias("messages"),
            F.count_distinct("source_topic").alias("feeds"),
            F.sum(size).alias("value_bytes"),
            F.max(size).alias("largest_bytes"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    total_messages = destinations.select(F.sum("messages")).scalar()
    return destinations.withColumn("traffic_share", F.col("messages") / total_messages)


def find_code_collisions(routed: DataFrame) -> DataFrame:
    """Find raw facility codes that map to the same destination and flag the most frequent one."""
    code_counts = materialize_checkpoint(
        routed.groupBy("topic", F.col("hmis_code").alias("raw_code")).agg(
            F.count("*").alias("messages")
        )
    )
    collisions = (
        code_counts.groupBy("topic")
        .agg(
            F.count("*").alias("spellings"),
            most_frequent("raw_code", "messages").alias("main_code"),
        )
        .where(F.col("spellings") > 1)
    )
    return (
        join_lookup(code_counts, collisions, ["topic"], "inner")
        .withColumn("is_main", F.col("raw_code") == F.col("main_code"))
        .drop("main_code")
    )


def find_name_collisions(routed: DataFrame) -> DataFrame:
    """Find destinations whose names differ only in case, dots or underscores."""
    topic_counts = materialize_checkpoint(
        routed.groupBy("topic")
        .agg(F.count("*").alias("messages"))
        .withColumn("folded_name", folded_name("topic"))
    )
    collisions = (
        topic_counts.groupBy("folded_name")
        .agg(F.count("*").alias("clashing_topics"))
        .where(F.col("clashing_topics") > 1)
    )
    return join_lookup(topic_counts, collisions, ["folded_name"], "inner").select(
        "topic", "folded_name", "clashing_topics", "messages"
    )


def build_delivery_log(routed: DataFrame) -> DataFrame:
    """Number each destination's records from 0 by arrival and flag out-of-order message times."""
    records = (
        with_message_time(routed)
        .select("topic", *ARRIVAL_ORDER, "message_time")
        .distinct()
    )
    is_out_of_order = (F.col("message_time") < F.col("newest_before")).eqNullSafe(True)
    return with_running_aggregates(
        records,
        ["topic"],
        ARRIVAL_ORDER,
        log_position=sum_before(F.lit(1)),
        newest_before=max_before("message_time"),
    ).select(
        "topic",
        "log_position",
        *POSITION_COLUMNS,
        "message_time",
        is_out_of_order.alias("is_overtaken")
    )


def find_inactive_periods(decisions: DataFrame, longer_than_days: int = 3) -> DataFrame:
    """Find periods in which a destination received no messages.

    Takes all routing decisions, because an ongoing inactive period is measured up to the latest
    message overall, whether routed or rejected.
    """
    if longer_than_days < 1:
        raise ValueError("A silence must last at least one day")
    # Inactive periods exceed one day, so only each day's first and last message are needed. This
    # limits the window input to one row per calendar day, regardless of a destination's volume.
    topic = F.when(F.isnull("reason"), F.col("destination")).alias("topic")
    daily_bounds = materialize_checkpoint(
        decisions.groupBy(topic, F.to_date("received_at").alias("day")).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("silent_from"),
        )
    )
    next_received_at = F.lead("first_received").over(
        Window.partitionBy("topic").orderBy("day")
    )
    period_end = F.coalesce("silent_until", "horizon")
    return (
        daily_bounds.where(F.isnotnull("topic"))
        .withColumn("silent_until", next_received_at)
        .withColumn("horizon", daily_bounds.select(F.max("silent_from")).scalar())
        .where(
            period_end - F.col("silent_from") > hours_interval(24 * longer_than_days)
        )
        .select(
            "topic",
            "silent_from",
            "silent_until",
            hours_between(F.col("silent_from"), period_end).alias("silent_hours"),
        )
    )
