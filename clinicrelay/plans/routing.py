"""Jobs that route stored feeds or run individual routing checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.functions.text import is_blank
from clinicrelay.operators.audits import code_mapping
from clinicrelay.operators.decoding import decode_headers, filter_valid_messages
from clinicrelay.operators.routing import (
    DEAD_LETTER_TOPIC,
    build_dead_letter_table,
    decide_routes,
    route,
)
from clinicrelay.plans.inputs import read_routed_feeds
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import ROUTED_FEEDS, scan_feeds
from clinicrelay.storage import resolve_output_folder

ROUTED_COLUMNS = (*POSITION_COLUMNS, "topic", "msg_key", "msg_value", "reason")


def route_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
) -> DataFrame:
    """Write each message to its facility's folder or, in an envelope, to the dead-letter folder.

    Returns the written rows, one per input row. The folders also store each message's
    transport headers and arrival time.
    """
    return _write_and_read_deliveries(
        route(read_routed_feeds(spark, data_dir), dead_letter_topic), output_dir
    )


def sink_by_facility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild only the facility folders, without resending dead letters."""
    deliveries = route(read_routed_feeds(spark, data_dir)).where(F.isnull("reason"))
    return _write_and_read_deliveries(deliveries, output_dir).drop("reason")


def sink_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
) -> DataFrame:
    """Rebuild only the dead-letter folder, using the rejected messages from all six feeds."""
    dead_letters = route(read_routed_feeds(spark, data_dir), dead_letter_topic).where(
        F.isnotnull("reason")
    )
    return _write_and_read_deliveries(dead_letters, output_dir)


def build_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected messages with their reason, error text, payload and dead-letter envelope."""
    return build_dead_letter_table(read_routed_feeds(spark, data_dir))


def flag_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message value is null or blank."""
    feeds = scan_feeds(spark, data_dir, *ROUTED_FEEDS)
    return feeds.select(*POSITION_COLUMNS, is_blank("msg_value").alias("is_empty"))


def flag_missing_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each parsable message lacks a header. An empty header counts as present."""
    status = F.col("status")
    return (
        decode_headers(read_routed_feeds(spark, data_dir))
        .where(status.isin("ok", "missing_header"))
        .select(
            *POSITION_COLUMNS, (status == "missing_header").alias("is_missing_header")
        )
    )


def flag_missing_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the facility code is blank for each message with a header."""
    headers = filter_valid_messages(decode_headers(read_routed_feeds(spark, data_dir)))
    return headers.select(
        *POSITION_COLUMNS, "message_id", is_blank("hmis_code").alias("is_missing_code")
    )


def clean_facility_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw facility code to its cleaned form and destination."""
    return code_mapping(read_routed_feeds(spark, data_dir))


def name_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the destination topic, valid or not, for each message with a non-null cleaned code."""
    return (
        decide_routes(read_routed_feeds(spark, data_dir))
        .where(F.isnotnull("code"))
        .select(*POSITION_COLUMNS, "code", F.col("destination").alias("topic"))
    )


def validate_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested destination is a valid broker topic name."""
    return (
        code_mapping(read_routed_feeds(spark, data_dir))
        .where(F.isnotnull("topic"))
        .groupBy("topic", F.length("topic").alias("name_length"), "is_valid")
        .agg(F.sum("messages").alias("messages"))
    )


def _write_and_read_deliveries(
    deliveries: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = deliveries.sparkSession
    folders = TopicFolders(resolve_output_folder(spark, output_dir, "destinations"))
    folders.write(deliveries)
    return folders.read(spark).select(*ROUTED_COLUMNS)
