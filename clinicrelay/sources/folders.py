"""Parquet storage for deliveries, partitioned by topic: ``<path>/topic=<name>/``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import with_join_hint
from clinicrelay.functions.text import byte_size
from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.schemas import POSITION_COLUMNS, STORED_DELIVERY_SCHEMA
from clinicrelay.sources.shared_table import TARGET_FILE_BYTES, SharedTable
from clinicrelay.storage import scratch_tables, materialize_parquet


@dataclass(frozen=True)
class TopicFolders(SharedTable):
    """A table partitioned by topic, written by both the service's streams and the repair jobs."""

    schema: str = STORED_DELIVERY_SCHEMA
    partition: str = "topic"

    def append_missing(
        self,
        deliveries: DataFrame,
        key_columns: Sequence[str] = ("topic", *POSITION_COLUMNS),
    ) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent.

        When the key includes topic and source topic, the scan is pruned to the destination
        partitions and, within them, to the row groups containing the incoming source topics.
        """
        spark = deliveries.sparkSession
        keys = list(key_columns)
        if self.is_new(spark):
            self.append(deliveries)
            return
        observation = Observation()
        topic_sets = [
            F.collect_set(column).alias(column) for column in ("topic", "source_topic")
        ]
        with scratch_tables(spark) as materialize:
            incoming = materialize(deliveries.observe(observation, *topic_sets))
            existing_keys = self.read(spark).select(*keys)
            for column, values in observation.get.items():
                if column in keys:
                    existing_keys = existing_keys.where(F.col(column).isin(values))
            # The incoming side is usually small, so existing keys are scanned but not shuffled.
            incoming_keys = with_join_hint(incoming.select(*keys))
            matched_keys = existing_keys.join(incoming_keys, keys, "left_semi")
            self.append(
                incoming.join(materialize(matched_keys.distinct()), keys, "left_anti")
            )

    def compact(
        self, spark: SparkSession, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> DataFrame:
        """Compact each topic in place and return its messages, value bytes and files before/after.

        Messages are unchanged. An interrupted run is safe to retry, and streams can resume.
        """
        segments = self.segments(spark)
        file_count = F.count_distinct("_metadata.file_name" if segments else "topic")
        by_topic = self.read(spark, segments).groupBy("topic")
        before = materialize_parquet(by_topic.agg(file_count.alias("files_before")))
        self.rewrite(spark, segments, target_file_bytes=target_file_bytes)
        after = (
            self.read(spark)
            .groupBy("topic")
            .agg(*traffic_aggregates(), file_count.alias("files_after"))
        )
        return after.join(before, "topic", "left").select(
            "topic", "messages", "value_bytes", "files_before", "files_after"
        )

    def expire(
        self, spark: SparkSession, as_of: datetime, retention: timedelta
    ) -> DataFrame:
        """Delete messages received before ``as_of - retention``; return (topic, expired) counts."""
        is_expired = F.col("received_at") < timestamp_ntz_literal(as_of - retention)
        return self.delete(spark, is_expired).withColumnRenamed("deleted", "expired")


def traffic_aggregates() -> list[Column]:
    """Return aggregates for the message count and the total UTF-8 size of the message values."""
    return [
        F.count("*").alias("messages"),
        F.sum(byte_size("msg_value")).alias("value_bytes"),
    ]
