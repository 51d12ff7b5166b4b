"""Jobs that read the raw feeds without parsing message payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.operators import routing
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.settings import SECONDARY_TOPIC_PREFIX, with_secondary_topics
from clinicrelay.sources.tables import DISPENSATIONS, ROUTED_FEEDS, scan_feeds

# Source topics of the stored tables.
ROUTED_TOPICS = ("prescriptions", "patient-profiles", "dispensation-acks")
DISPENSATION_TOPIC = "dispensations"


def scan_routing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the routing input: three primary topics and their secondary-network counterparts."""
    return _select_subscribed_topics(
        scan_feeds(spark, data_dir, *ROUTED_FEEDS),
        *with_secondary_topics(*ROUTED_TOPICS)
    )


def scan_dispensations(
    spark: SparkSession, data_dir: str, topic: str = DISPENSATION_TOPIC
) -> DataFrame:
    """Read the prime filter's input: the dispensation feed, which has no secondary topic."""
    return _select_subscribed_topics(scan_feeds(spark, data_dir, DISPENSATIONS), topic)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the routed feeds without deduplicating, tagging each row with its feed and network."""
    topic = F.col("source_topic")
    is_secondary = topic.startswith(SECONDARY_TOPIC_PREFIX)
    feed = F.when(
        is_secondary, F.substr(topic, F.lit(len(SECONDARY_TOPIC_PREFIX) + 1))
    ).otherwise(topic)
    return scan_feeds(spark, data_dir, *ROUTED_FEEDS).select(
        *POSITION_COLUMNS,
        feed.alias("feed"),
        is_secondary.alias("is_twin"),
        "msg_key",
        "msg_value"
    )


def drop_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null values from the routed feeds, as a compacted topic treats them as tombstones."""
    feeds = scan_feeds(spark, data_dir, *ROUTED_FEEDS)
    return routing.drop_null_values(feeds).select(
        *POSITION_COLUMNS, "msg_key", "msg_value"
    )


def _select_subscribed_topics(feeds: DataFrame, *topics: str) -> DataFrame:
    header_count = F.zeroifnull(F.array_size("headers")).alias("header_count")
    return feeds.where(F.col("source_topic").isin(*topics)).select(
        *POSITION_COLUMNS, "received_at", "msg_key", "msg_value", header_count
    )
