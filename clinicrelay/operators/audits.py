"""Audit tables that report the outcomes and reject reasons of routing and the prime filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import with_global_rank
from clinicrelay.functions.codes import clean_code, destination_name, is_valid_topic
from clinicrelay.functions.columns import most_frequent, sum_where
from clinicrelay.functions.text import is_blank
from clinicrelay.operators.decoding import decode_headers
from clinicrelay.operators.eligibility import (
    arrival_clock,
    classify,
    drop_reason,
    validate_dispensations,
)
from clinicrelay.operators.routing import decide_routes, routing_outcome
from clinicrelay.schemas import POSITION_COLUMNS

AGE_LIMITS_HOURS = (1, 6, 12, 24, 48, 72, 168, 720)
UNKNOWN_SITE = "(none)"


def routing_outcomes(feeds: DataFrame) -> DataFrame:
    """Count messages and distinct destinations per feed and routing outcome."""
    destination = F.when(F.isnull("reason"), F.col("destination"))
    return (
        decide_routes(feeds)
        .groupBy("source_topic", routing_outcome(), destination.alias("destination"))
        .count()
        .groupBy("source_topic", "outcome")
        .agg(F.sum("count").alias("messages"), F.count("*").alias("destinations"))
    )


def code_mapping(feeds: DataFrame) -> DataFrame:
    """Return each raw facility code with its cleaned form, destination and message count."""
    return (
        decode_headers(feeds)
        .where(~is_blank("hmis_code"))
        .groupBy(F.col("hmis_code").alias("raw_code"))
        .agg(F.count("*").alias("messages"))
        .withColumn("code", clean_code("raw_code"))
        .withColumn("topic", destination_name("code"))
        .select(
            "raw_code",
            "code",
            "topic",
            is_valid_topic("topic").alias("is_valid"),
            "messages",
        )
    )


def changed_codes(feeds: DataFrame) -> DataFrame:
    """Return messages whose cleaned facility code is non-null and differs from the raw code."""
    return (
        decide_routes(feeds)
        .where(F.col("code") != F.col("hmis_code"))
        .select(
            *POSITION_COLUMNS,
            "message_id",
            F.col("hmis_code").alias("raw_code"),
            "code",
            F.isnull("reason").alias("is_routed"),
        )
    )


def eligibility_outcomes(dispensations: DataFrame, replay_clock: Column) -> DataFrame:
    """Count dispensations per outcome, both on arrival and at ``replay_clock``, in one pass."""
    clocks = {"on_arrival": arrival_clock(), "on_replay": replay_clock}
    outcomes = [
        F.coalesce(drop_reason(clock), F.lit("forwarded")).alias(name)
        for name, clock in clocks.items()
    ]
    return (
        validate_dispensations(dispensations)
        .groupBy(*outcomes)
        .count()
        .unpivot("count", list(clocks), "clock", "outcome")
        .groupBy("outcome")
        .agg(
            *[sum_where(F.col("clock") == name, "count").alias(name) for name in clocks]
        )
    )


def age_limit_sweep(
    dispensations: DataFrame, limits_hours: Sequence[int] = AGE_LIMITS_HOURS
) -> DataFrame:
    """Count the dispensations each age limit would forward or drop on arrival, in one pass."""

    def count_outcomes(limit: int) -> Column:
        reason = drop_reason(arrival_clock(), limit)
        return F.struct(
            F.lit(limit).alias("max_age_hours"),
            F.count_if(reason.isNull()).alias("forwarded"),
            F.count_if(reason == "stale").alias("stale"),
            F.count_if(reason != "stale").alias("otherwise_dropped"),
        )

    sweep = F.array(*map(count_outcomes, limits_hours)).alias("sweep")
    return validate_dispensations(dispensations).agg(sweep).select(F.inline("sweep"))


def message_outcomes(feeds: DataFrame, dispensations: DataFrame) -> DataFrame:
    """Union the routing and prime filter outcomes. ``reason`` is null for delivered messages."""
    columns = ("source_topic", "received_at", "msg_key", "reason")
    routing = decide_routes(feeds).select(*columns, F.lit(True).alias("is_routable"))
    prime = classify(dispensations, arrival_clock()).select(
        *columns, F.lit(False).alias("is_routable")
    )
    return routing.unionByName(prime)


def daily_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Count received messages and their outcomes per feed and arrival date."""
    routable = F.col("is_routable")
    passed = F.isnull("reason")
    return outcomes.groupBy(
        "source_topic", F.to_date("received_at").alias("received_on")
    ).agg(
        F.count("*").alias("received"),
        F.count_if(routable & passed).alias("routed"),
        F.count_if(routable & ~passed).alias("dead_lettered"),
        F.count_if(~routable & passed).alias("forwarded"),
        F.count_if(~routable & ~passed).alias("dropped"),
    )


def rank_sites_by_loss_rate(outcomes: DataFrame) -> DataFrame:
    """Rank sending sites by message loss rate and report each site's most frequent reason."""
    site_stats = (
        outcomes.groupBy(
            F.coalesce("msg_key", F.lit(UNKNOWN_SITE)).alias("site"), "reason"
        )
        .count()
        .groupBy("site")
        .agg(
            F.sum("count").alias("messages"),
            sum_where(F.isnotnull("reason"), "count").alias("lost"),
            most_frequent("reason", "count").alias("top_reason"),
        )
        .withColumn("loss_rate", F.col("lost") / F.col("messages"))
    )
    return with_global_rank(site_stats, "loss_rate", "loss_rank").select(
        "site", "messages", "lost", "loss_rate", "top_reason", "loss_rank"
    )


def detect_reject_spikes(
    feeds: DataFrame, baseline_days: int = 28, factor: int = 3, min_rejected: int = 3
) -> DataFrame:
    """Flag days on which a feed's reject rate exceeds ``factor`` times its trailing baseline."""
    # The window input is pre-aggregated to one row per feed and calendar day.
    baseline_window = (
        Window.partitionBy("source_topic")
        .orderBy(F.unix_date("received_on"))
        .rangeBetween(-baseline_days, -1)
    )

    def multiply(left: str, right: str) -> Column:
        """Multiply as decimals, since cross-multiplying to compare rates can overflow 64 bits."""
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    is_spike = (F.col("rejected") >= min_rejected) & (
        multiply("rejected", "baseline_messages")
        > multiply("baseline_rejected", "messages") * factor
    )
    return (
        decide_routes(feeds)
        .groupBy("source_topic", F.to_date("received_at").alias("received_on"))
        .agg(F.count("*").alias("messages"), F.count("reason").alias("rejected"))
        .withColumns(
            {
                "baseline_messages": F.coalesce(
                    F.sum("messages").over(baseline_window), F.lit(0)
                ),
                "baseline_rejected": F.coalesce(
                    F.sum("rejected").over(baseline_window), F.lit(0)
                ),
            }
        )
        .withColumn("is_spike", is_spike)
    )
