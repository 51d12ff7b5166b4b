"""Shared helpers for jobs that replay stored feeds through the streaming queries."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.plans.inputs import split_by_arrival
from clinicrelay.sources.feed_files import (
    FeedFiles,
    write_to_landing,
    open_tables_in_place,
)
from clinicrelay.sources.tables import scan_feeds
from clinicrelay.streaming.launch import RunConfig

_BATCHES_PER_RUN = 2


def create_run_config(job_dir: str, run_number: int | None = None) -> RunConfig:
    """Configure a run that processes all available data and checkpoints under ``job_dir``."""
    return RunConfig(f"{job_dir}/_progress", number=run_number)


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table: str, job_dir: str, in_place: bool
) -> DataFrame:
    """Read a stored table as a streaming DataFrame.

    Micro-batches consist of whole files. By default the table is first split into files under
    ``job_dir``, so even a single-file table yields several batches. ``in_place`` skips this copy.
    """
    if in_place:
        return open_tables_in_place(spark, data_dir, [table]).stream(spark)
    return write_to_landing(
        scan_feeds(spark, data_dir, table), f"{job_dir}/_landing/{table}"
    ).stream(spark)


def simulate_restart(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_dir: str,
    stop_at: datetime,
) -> Iterator[tuple[RunConfig, FeedFiles]]:
    """Yield two runs on one source. Data from ``stop_at`` onward lands only after the first run."""
    splits = split_by_arrival(scan_feeds(spark, data_dir, *tables), stop_at)
    for run_number, messages in enumerate(splits, start=1):
        files = write_to_landing(
            messages, f"{job_dir}/_landing/feeds", run_number, _BATCHES_PER_RUN
        )
        yield create_run_config(job_dir, run_number), files
