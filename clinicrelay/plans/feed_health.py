"""Data quality jobs for the feeds and their stored copies."""

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.operators import estimates, feed_health
from clinicrelay.plans.inputs import read_dispensation_feed, read_routed_feeds
from clinicrelay.sources.tables import ALL_FEEDS, read_feeds, scan_feeds


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source partition's offsets, duplicate and missing records, and load skew."""
    return feed_health.summarize_partitions(scan_feeds(spark, data_dir, *ALL_FEEDS))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the stored feeds so they can be fetched again."""
    return feed_health.find_missing_offset_ranges(
        scan_feeds(spark, data_dir, *ALL_FEEDS)
    )


def resent_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message IDs, distinguishing resends from reused IDs."""
    return feed_health.find_duplicate_ids(read_feeds(spark, data_dir, *ALL_FEEDS))


def header_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each header field by sending application."""
    return feed_health.profile_headers(read_feeds(spark, data_dir, *ALL_FEEDS))


def body_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each routed feed's body fields, their types and when they first appeared."""
    return feed_health.profile_body_field_types(read_routed_feeds(spark, data_dir))


def dispensation_type_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the type mismatches that prevent well-formed dispensations from being decoded."""
    return feed_health.count_type_mismatches(read_dispensation_feed(spark, data_dir))


def arrival_lag_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dispensation arrival lag per facility to detect outages and clock skew."""
    return feed_health.summarize_arrival_lag(read_dispensation_feed(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's monthly percentiles of arrival lag and message size."""
    return estimates.estimate_lag_percentiles(read_feeds(spark, data_dir, *ALL_FEEDS))
