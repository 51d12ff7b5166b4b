"""Approximate aggregates using bounded-size sketches, which merge map-side and so tolerate skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.text import byte_size
from clinicrelay.functions.times import month_start
from clinicrelay.operators.decoding import decode_headers
from clinicrelay.operators.feed_health import with_lag

ALL_LABEL = "(all)"


def estimate_distinct_patients(
    facts: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Count messages and estimate distinct patients per facility and month, with totals.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    It is exact up to its capacity, and by default within about 0.8% beyond that. The facility,
    month and grand totals merge the per-group sketches instead of rescanning the messages.
    """
    keys = ["facility_code", "year_month"]
    sketches = (
        facts.withColumn(
            "year_month", F.substring(F.col("dispensed_on").cast("string"), 1, 7)
        )
        .dropna(subset=[*keys, "patient_guid"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.theta_sketch_agg("patient_guid", log2_sketch_size).alias("sketch"),
        )
    )
    patient_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", log2_sketch_size)
    )
    aggregates = [F.sum("messages").alias("messages"), patient_count.alias("patients")]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregates
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = sketches.agg(*aggregates).fillna(0)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        ALL_LABEL, keys
    )


def estimate_lag_percentiles(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate lag and size percentiles per feed and month, with rank error at most 1/accuracy."""
    return (
        with_lag(decode_headers(messages))
        .groupBy("source_topic", month_start("received_at").alias("month_start"))
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("lags"),
            F.percentile_approx(byte_size("msg_value"), 0.99, accuracy).alias(
                "bytes_p99"
            ),
        )
        .select(
            "source_topic",
            "month_start",
            "messages",
            F.col("lags")[0].alias("lag_p50"),
            F.col("lags")[1].alias("lag_p90"),
            F.col("lags")[2].alias("lag_p99"),
            "bytes_p99",
        )
    )


def estimate_hot_destinations(
    routed: DataFrame, min_share: float = 0.02, tolerance: float = 0.001
) -> DataFrame:
    """Find destinations that receive at least ``min_share`` of a month's routed messages.

    The count error is at most ``tolerance`` times the monthly total. Destinations within that
    margin of the threshold are included to avoid false negatives.
    """
    share_threshold = min_share - tolerance
    # A frequent-items sketch with m counters has an error below 3.5 / m of the total row count.
    num_counters = math.ceil(3.5 / tolerance)
    k = math.ceil(1 / share_threshold)
    top_k = F.call_function(
        "approx_top_k", F.col("topic"), F.lit(k), F.lit(num_counters)
    )
    return (
        routed.groupBy(month_start("received_at").alias("month_start"))
        .agg(F.count("*").alias("month_messages"), top_k.alias("top"))
        .select(
            "month_start", "month_messages", F.inline("top").alias("topic", "messages")
        )
        .where(F.col("messages") >= share_threshold * F.col("month_messages"))
        .select("month_start", "topic", "month_messages", "messages")
    )
