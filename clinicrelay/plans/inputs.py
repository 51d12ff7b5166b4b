"""Shared job inputs and default dates for the reporting year."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators.ledger import build_ledger_entries
from clinicrelay.operators.routing import routed_messages
from clinicrelay.sources.keyed_table import KeyedTable
from clinicrelay.sources.tables import DISPENSATIONS, ROUTED_FEEDS, read_feeds

# Reports cover March 2023 to February 2024 unless a job is given other dates.
YEAR_START = datetime(2023, 3, 1)
YEAR_END = datetime(2024, 3, 1)
LAST_QUARTER_START = datetime(2023, 12, 1)


def read_routed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw prescription, profile and acknowledgement messages."""
    return read_feeds(spark, data_dir, *ROUTED_FEEDS)


def read_dispensation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw dispensation messages."""
    return read_feeds(spark, data_dir, DISPENSATIONS)


def read_routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages that are successfully routed to a facility."""
    return routed_messages(read_routed_feeds(spark, data_dir))


def load_ledger_entries(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Load deduplicated dispensations from ``ledger_dir`` if set, otherwise from the feed."""
    if ledger_dir:
        return get_ledger_table(spark, ledger_dir).read()
    return build_ledger_entries(read_dispensation_feed(spark, data_dir))


def get_ledger_table(spark: SparkSession, ledger_dir: str) -> KeyedTable:
    """Return the table maintained by the ``dispensation_ledger`` job."""
    return KeyedTable(spark, ledger_dir, ["message_id"])


def split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into messages received before ``cutoff`` and the rest. Both filters push down to Parquet."""
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    return messages.where(is_before_cutoff), messages.where(~is_before_cutoff)
