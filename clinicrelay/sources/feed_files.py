"""Streaming source over Parquet copies of the feeds, for replays and running without a broker."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.schemas import STORED_FEED_SCHEMA
from clinicrelay.sources.files import (
    ManagedFolder,
    count_paths,
    exists,
    count_input_files,
)
from clinicrelay.sources.tables import repartition_for_parsing, scan_feeds

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FeedFiles:
    """Feed files under a folder or glob pattern. A stream reads each file once, oldest first."""

    path: str
    files_per_batch: int = MAX_FILES_PER_BATCH

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the files as a stream of envelopes."""
        reader = spark.readStream.schema(STORED_FEED_SCHEMA).options(
            maxFilesPerTrigger=self.files_per_batch,
            # By default a file is skipped if it is a week older than the newest one.
            maxFileAge="36500d",
        )
        return repartition_for_parsing(
            reader.parquet(self.path).withColumnRenamed("topic", "source_topic")
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream only the given topics. The filter is pushed down to the Parquet scan."""
        return self.stream(spark).where(F.col("source_topic").isin(list(topics)))


def build_tables_glob(data_dir: str, tables: Sequence[str]) -> str:
    """Build a glob pattern that matches the given stored tables."""
    return f"{data_dir}/{{{','.join(tables)}}}.parquet"


def open_tables_in_place(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> FeedFiles:
    """Return a source that reads stored tables in place, in a few micro-batches of whole files."""
    num_files = count_input_files(scan_feeds(spark, data_dir, *tables))
    return FeedFiles(
        build_tables_glob(data_dir, tables), _files_per_batch(num_files, REPLAY_BATCHES)
    )


def write_to_landing(
    messages: DataFrame,
    landing_dir: str,
    load_id: int = 1,
    num_batches: int = REPLAY_BATCHES,
) -> FeedFiles:
    """Write messages to a landing folder, split for streaming in ``num_batches`` micro-batches.

    The load is published atomically. The write is skipped if ``load_id`` has already been written.
    """
    spark = messages.sparkSession
    load_dir = f"{landing_dir}/load-{load_id}"
    if not exists(spark, load_dir):
        staging = ManagedFolder(spark, landing_dir, "draft")
        writer = messages.withColumnRenamed("source_topic", "topic").write
        writer.option("maxRecordsPerFile", math.ceil(messages.count() / num_batches))
        writer.parquet(staging.path)
        if not staging.publish(load_dir):
            staging.remove()
    num_files = count_paths(spark, f"{load_dir}/*.parquet")
    return FeedFiles(f"{landing_dir}/load-*", _files_per_batch(num_files, num_batches))


def _files_per_batch(num_files: int, num_batches: int) -> int:
    return min(max(math.ceil(num_files / num_batches), 1), MAX_FILES_PER_BATCH)
