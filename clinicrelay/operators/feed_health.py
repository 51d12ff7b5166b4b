"""Data quality metrics for feed completeness, consistency and timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import (
    exact_percentile,
    min_after,
    value_distribution,
    with_running_aggregates,
)
from clinicrelay.functions.codes import clean_code
from clinicrelay.functions.columns import sum_where
from clinicrelay.functions.text import byte_size, digest, is_blank, null_if_blank
from clinicrelay.functions.times import seconds_between
from clinicrelay.operators.decoding import (
    decode_dispensations,
    decode_headers,
    find_dispensation_type_errors,
    extract_extra_fields,
    filter_valid_messages,
)
from clinicrelay.operators.eligibility import with_message_time
from clinicrelay.schemas import ARRIVAL_ORDER, HEADER_FIELDS, POSITION_COLUMNS

NO_SENDER = "(none)"
SECONDS_PER_DAY = 86_400

_PARTITION_KEY = ("source_topic", "msg_partition")


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Report each source partition's offset range, duplicates, gaps and load vs. the topic mean."""
    records = messages.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("copies"), F.max(byte_size("msg_value")).alias("size")
    )
    partition_stats = records.groupBy(*_PARTITION_KEY).agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - (F.count("*") - 1)).alias(
            "missing_offsets"
        ),
        F.sum("size").alias("value_bytes"),
    )
    # The window input is pre-aggregated to one row per broker partition.
    mean_load = F.avg("records").over(Window.partitionBy("source_topic"))
    return partition_stats.withColumn("load_ratio", F.col("records") / mean_load)


def find_missing_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between each partition's first and last stored record."""
    # Gaps and islands: boundary n (the "seam" column) lies between offsets n and n + 1. Boundaries
    # with a record on both sides are dropped, so only the ends of contiguous ranges need sorting.
    offset = F.col("msg_offset")
    boundary = F.col("seam")
    range_bounds = (
        messages.withColumn("seam", F.explode(F.array(offset - 1, offset)))
        .groupBy(*_PARTITION_KEY, "seam")
        .agg(
            F.max(F.when(offset == boundary, F.col("received_at"))).alias(
                "received_before"
            ),
            F.max(F.when(offset > boundary, F.col("received_at"))).alias(
                "received_after"
            ),
        )
        .where(F.isnull("received_before") | F.isnull("received_after"))
    )
    next_boundary = min_after(F.struct("seam", "received_after"))
    return (
        with_running_aggregates(
            range_bounds, _PARTITION_KEY, ["seam"], resumed=next_boundary
        )
        .where(F.isnotnull("received_before") & F.isnotnull("resumed"))
        .select(
            *_PARTITION_KEY,
            (boundary + 1).alias("first_missing"),
            F.col("resumed.seam").alias("last_missing"),
            (F.col("resumed.seam") - boundary).alias("missing_offsets"),
            "received_before",
            "resumed.received_after",
        )
    )


def find_duplicate_ids(messages: DataFrame) -> DataFrame:
    """Find message IDs that occur in multiple records and flag those with conflicting payloads."""
    records = (
        decode_headers(messages)
        .where(~is_blank("message_id"))
        .select("message_id", *ARRIVAL_ORDER, digest("msg_value").alias("content"))
        .distinct()
    )
    return (
        records.groupBy("message_id")
        .agg(
            F.count("*").alias("sends"),
            # There are few feeds, and a second distinct count would triple the shuffle.
            F.size(F.collect_set("source_topic")).cast("bigint").alias("feeds"),
            F.count_distinct("content").alias("variants"),
            (F.count_distinct("content") > 1).alias("is_conflict"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("sends") > 1)
    )


def profile_headers(messages: DataFrame) -> DataFrame:
    """Count null, blank, populated and distinct values per sending application and header field."""
    sender = F.coalesce(null_if_blank("sending_application"), F.lit(NO_SENDER)).alias(
        "sender"
    )
    fields = [F.col(name).alias(key) for key, name in HEADER_FIELDS.items()]
    is_null = F.isnull("value")
    is_populated = ~is_blank("value")
    return (
        filter_valid_messages(decode_headers(messages))
        .select(sender, *fields)
        .unpivot("sender", list(HEADER_FIELDS), "field_name", "value")
        .groupBy("sender", "field_name", "value")
        .count()
        .groupBy("sender", "field_name")
        .agg(
            sum_where(is_null, "count").alias("null_values"),
            sum_where(~is_null & ~is_populated, "count").alias("blank_values"),
            sum_where(is_populated, "count").alias("filled_values"),
            F.count_if(is_populated).alias("distinct_values"),
        )
    )


def profile_body_field_types(messages: DataFrame) -> DataFrame:
    """Profile each feed's top-level body fields by JSON type, with first and last arrival times."""
    # Each window partition has one row per JSON type, so at most six rows.
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("source_topic", "field_name")
    )
    return (
        extract_extra_fields(messages)
        .groupBy("source_topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn("is_mixed", type_count > 1)
    )


def count_type_mismatches(dispensations: DataFrame) -> DataFrame:
    """Count dispensations with a type mismatch, per schema field and actual JSON type."""
    type_errors = find_dispensation_type_errors(dispensations)
    return type_errors.groupBy("field_path", "found_type").agg(
        F.count("*").alias("messages")
    )


def with_lag(decoded: DataFrame) -> DataFrame:
    """Keep the messages with a valid header time and add their arrival ``lag`` in seconds."""
    return (
        with_message_time(decoded)
        .where(F.isnotnull("message_time"))
        .withColumn("lag", seconds_between(F.col("message_time"), F.col("received_at")))
    )


def summarize_arrival_lag(dispensations: DataFrame) -> DataFrame:
    """Summarize dispensation arrival lag per facility, with an exact median and 95th percentile."""
    lags = (
        with_lag(decode_dispensations(dispensations))
        .select(clean_code("hmis_code").alias("facility_code"), "lag")
        .where(F.isnotnull("facility_code"))
    )
    return (
        value_distribution(lags, ["facility_code"], "lag")
        .groupBy("facility_code")
        .agg(
            F.sum("frequency").alias("messages"),
            sum_where(F.col("lag") < 0, "frequency").alias("ahead"),
            sum_where(F.col("lag") > SECONDS_PER_DAY, "frequency").alias(
                "over_one_day"
            ),
            exact_percentile("lag", 50).alias("median_lag"),
            exact_percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
