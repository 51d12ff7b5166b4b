"""Streaming aggregations persisted to keyed tables.

Running totals are held in Spark's state store, and each batch upserts the ones that changed.
Replaying a batch writes the same values, so the upserts are idempotent. There is no watermark, so
late data is always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicrelay.functions.codes import clean_code
from clinicrelay.functions.text import byte_size, digest
from clinicrelay.functions.times import time_bucket_start
from clinicrelay.operators.eligibility import filter_eligible_on_arrival
from clinicrelay.operators.ledger import project_stock_fields, extract_stock_lines
from clinicrelay.operators.routing import decide_routes, routing_outcome
from clinicrelay.sources.keyed_table import KeyedTable
from clinicrelay.streaming.copies import deduplicate_stream
from clinicrelay.streaming.launch import RunConfig

_OUTCOME_KEY = ("hour_start", "source_topic", "outcome")
_STOCK_KEY = ("facility_code", "medication_id")


def start_hourly_outcomes(
    feeds_df: DataFrame, table_dir: str, run_config: RunConfig
) -> StreamingQuery:
    """Count messages and bytes per hour of arrival, feed and routing outcome."""
    counts_df = (
        decide_routes(feeds_df)
        .withColumns(
            {
                "hour_start": time_bucket_start("received_at", 60),
                "outcome": routing_outcome(),
            }
        )
        .groupBy(*_OUTCOME_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.sum(byte_size("msg_value")).alias("value_bytes"),
        )
    )
    return _start_upserts(
        counts_df, table_dir, _OUTCOME_KEY, run_config, "hourly-outcomes"
    )


def read_hourly_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current hourly outcome counts."""
    return KeyedTable(spark, table_dir, _OUTCOME_KEY).read()


def start_stock_totals(
    dispensations_df: DataFrame, table_dir: str, run_config: RunConfig
) -> StreamingQuery:
    """Aggregate forwarded stock per facility and medication, deduplicating messages by payload."""
    messages_df = (
        filter_eligible_on_arrival(dispensations_df)
        .select(
            digest("msg_value").alias("content"),
            clean_code("hmis_code").alias("facility_code"),
            "message_time",
            project_stock_fields().alias("drugs"),
        )
        .where(F.isnotnull("facility_code"))
    )
    totals_df = (
        extract_stock_lines(deduplicate_stream(messages_df, "content"))
        .groupBy(*_STOCK_KEY)
        .agg(
            F.count("*").alias("drug_lines"),
            F.sum("quantity_dispensed").alias("quantity"),
            F.max("message_time").alias("latest_message_time"),
        )
    )
    return _start_upserts(totals_df, table_dir, _STOCK_KEY, run_config, "stock-totals")


def read_stock_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current stock totals."""
    return KeyedTable(spark, table_dir, _STOCK_KEY).read()


def _start_upserts(
    totals_df: DataFrame,
    table_dir: str,
    key_columns: Sequence[str],
    run_config: RunConfig,
    name: str,
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        KeyedTable(updates_df.sparkSession, table_dir, key_columns).upsert(updates_df)

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return run_config.start(totals_df.sparkSession, writer, name)
