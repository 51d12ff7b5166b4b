"""Access to the stored feeds and lookup tables.

Each table is a file or directory named ``<name>.parquet`` in the data directory. The service's
archive can be read in place of the four feeds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.schemas import (
    ARCHIVED_MESSAGE_SCHEMA,
    ENVELOPE_COLUMNS,
    FACILITIES_SCHEMA,
    MEDICATIONS_SCHEMA,
    STORED_FEED_SCHEMA,
    TRACE_EVENT_SCHEMA,
)
from clinicrelay.sources.files import exists
from clinicrelay.sources.shared_table import SharedTable

PARSE_TASKS_SETTING = "spark.clinicrelay.parseTasks"

PRESCRIPTIONS = "prescriptions"
PROFILES = "patient_profiles"
ACKS = "dispensation_acks"
DISPENSATIONS = "dispensations"
DEAD_LETTER_BACKLOG = "dead_letter_backlog"
ROUTED_FEEDS = (PRESCRIPTIONS, PROFILES, ACKS)
ALL_FEEDS = (*ROUTED_FEEDS, DISPENSATIONS)


def table_paths(data_dir: str, tables: Sequence[str]) -> list[str]:
    """Return the Parquet path of each named table."""
    return [f"{data_dir}/{table}.parquet" for table in tables]


def scan_feeds(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read feed tables in a single scan, preserving duplicates and each row's source topic."""
    archive = get_archive_table(data_dir)
    if set(tables) <= set(ALL_FEEDS) and exists(spark, archive.path):
        return (
            archive.read(spark)
            .where(F.col("feed").isin(*tables))
            .select(*ENVELOPE_COLUMNS)
        )
    feeds_df = spark.read.schema(STORED_FEED_SCHEMA).parquet(
        *table_paths(data_dir, tables)
    )
    return feeds_df.withColumnRenamed("topic", "source_topic")


def read_feeds(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read feeds with :func:`scan_feeds` and repartition them for parsing, if configured."""
    return repartition_for_parsing(scan_feeds(spark, data_dir, *tables))


def repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition messages into ``spark.clinicrelay.parseTasks`` partitions, if it is set.

    This helps when the input is a few small files that take seconds to parse but cannot be split.
    By default, messages are parsed in their input partitions without a shuffle.
    """
    num_tasks = messages_df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return messages_df.repartition(int(num_tasks)) if num_tasks else messages_df


def get_archive_table(archive_dir: str) -> SharedTable:
    """Return the archive of all messages read by the service, partitioned by arrival date."""
    return SharedTable(
        f"{archive_dir}/archived_feeds", ARCHIVED_MESSAGE_SCHEMA, "received_on"
    )


def to_archive_rows(messages_df: DataFrame, feed: Column) -> DataFrame:
    """Project messages to the archive schema."""
    received_on = F.to_date("received_at").alias("received_on")
    return messages_df.select(*ENVELOPE_COLUMNS, feed.alias("feed"), received_on)


def get_trace_table(trace_dir: str) -> SharedTable:
    """Return the table of drop, dead-letter and cleaning events, partitioned by arrival month."""
    return SharedTable(trace_dir, TRACE_EVENT_SCHEMA, "month_start")


def read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facility lookup table."""
    return spark.read.schema(FACILITIES_SCHEMA).parquet(
        *table_paths(data_dir, ["facilities"])
    )


def read_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the medication lookup table."""
    return spark.read.schema(MEDICATIONS_SCHEMA).parquet(
        *table_paths(data_dir, ["medications"])
    )
