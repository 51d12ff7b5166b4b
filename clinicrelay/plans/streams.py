"""Jobs that replay stored feeds through the streaming queries and return their output.

They rebuild a stream's output from the archive or simulate a restart. Each job resumes when rerun
with the same ``output_dir``. For live input, see :mod:`clinicrelay.streaming`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators.eligibility import arrival_clock
from clinicrelay.plans.eligibility import PRIME_COLUMNS
from clinicrelay.plans.inputs import LAST_QUARTER_START
from clinicrelay.plans.replays import (
    replay_table_as_stream,
    create_run_config,
    simulate_restart,
)
from clinicrelay.plans.routing import ROUTED_COLUMNS
from clinicrelay.sources.feed_files import open_tables_in_place
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.shared_table import TARGET_FILE_BYTES
from clinicrelay.sources.tables import ACKS, DISPENSATIONS, ROUTED_FEEDS
from clinicrelay.storage import resolve_output_folder
from clinicrelay.streaming import acks, copies, sessions, totals
from clinicrelay.streaming.relay import start_prime, start_routing


def stream_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the six feeds as a stream, to one folder per facility and one for dead letters."""
    folder = resolve_output_folder(spark, output_dir, "routing")
    return (
        _stream_to_destinations(spark, data_dir, folder)
        .read(spark)
        .select(*ROUTED_COLUMNS)
    )


def stream_routing_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Stop and restart the routing stream; each message is delivered by one of the two runs."""
    folder = resolve_output_folder(spark, output_dir, "routing-resume")
    destinations = TopicFolders(folder)
    for run, files in simulate_restart(spark, data_dir, ROUTED_FEEDS, folder, stop_at):
        start_routing(files.stream(spark), destinations, run).awaitTermination()
    return destinations.read(spark).select(*ROUTED_COLUMNS, "run_number")


def compact_destination_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream the feeds to their destination folders, then compact the small files in each."""
    folder = resolve_output_folder(spark, output_dir, "compaction")
    return _stream_to_destinations(spark, data_dir, folder).compact(
        spark, target_file_bytes
    )


def stream_eligible(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Forward eligible dispensations as a stream, evaluating eligibility at arrival time."""
    folder = resolve_output_folder(spark, output_dir, "prime")
    prime_sink = TopicFolders(folder, fans_out=False)
    dispensations = replay_table_as_stream(
        spark, data_dir, DISPENSATIONS, folder, in_place
    )
    start_prime(
        dispensations, prime_sink, create_run_config(folder), arrival_clock()
    ).awaitTermination()
    return prime_sink.read(spark).select(*PRIME_COLUMNS)


def stream_eligible_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = datetime(2024, 2, 1),
    restart_at: datetime = datetime(2024, 2, 8, 12),
) -> DataFrame:
    """Restart the prime stream after an outage, dropping messages that became stale during it."""
    folder = resolve_output_folder(spark, output_dir, "prime-resume")
    prime_sink = TopicFolders(folder, fans_out=False)
    clock_by_run = {
        1: arrival_clock(),
        2: F.greatest(arrival_clock(), timestamp_ntz_literal(restart_at)),
    }
    for run, files in simulate_restart(
        spark, data_dir, [DISPENSATIONS], folder, stop_at
    ):
        start_prime(
            files.stream(spark), prime_sink, run, clock_by_run[run.number]
        ).awaitTermination()
    return prime_sink.read(spark).select(*PRIME_COLUMNS, "run_number")


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Route the feeds as a stream, deduplicating by payload even across a restart."""
    folder = resolve_output_folder(spark, output_dir, "drop-resends")
    destinations = TopicFolders(folder)
    for run, files in simulate_restart(spark, data_dir, ROUTED_FEEDS, folder, stop_at):
        copies.start_deduplicated_routing(
            files.stream(spark), destinations, run
        ).awaitTermination()
    return destinations.read(spark).select("msg_value", "topic", "message_id")


def stream_outcome_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a table of hourly routing outcomes per feed from the stream."""
    folder = resolve_output_folder(spark, output_dir, "hourly-outcomes")
    feeds = _read_routed_stream(spark, data_dir)
    totals.start_hourly_outcomes(
        feeds, f"{folder}/table", create_run_config(folder)
    ).awaitTermination()
    return totals.read_hourly_outcomes(spark, f"{folder}/table")


def stream_ack_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Match forwarded dispensations to the acknowledgements that follow within one day."""
    folder = resolve_output_folder(spark, output_dir, "ack-matching")
    dispensations = replay_table_as_stream(
        spark, data_dir, DISPENSATIONS, folder, in_place
    )
    acknowledgements = replay_table_as_stream(spark, data_dir, ACKS, folder, in_place)
    acks.start_ack_matching(
        dispensations, acknowledgements, folder, create_run_config(folder)
    ).awaitTermination()
    return acks.read_pairs(spark, folder)


def stream_upload_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Sessionize each site's dispensations using a 30-minute inactivity gap."""
    folder = resolve_output_folder(spark, output_dir, "upload-sessions")
    dispensations = replay_table_as_stream(
        spark, data_dir, DISPENSATIONS, folder, in_place
    )
    table_dir = f"{folder}/table"
    sessions.start_upload_sessions(
        dispensations, table_dir, create_run_config(folder)
    ).awaitTermination()
    return sessions.read_upload_sessions(spark, table_dir)


def stream_stock_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Maintain running totals of forwarded stock per facility and medication across a restart."""
    folder = resolve_output_folder(spark, output_dir, "stock-totals")
    for run, files in simulate_restart(
        spark, data_dir, [DISPENSATIONS], folder, stop_at
    ):
        totals.start_stock_totals(
            files.stream(spark), f"{folder}/table", run
        ).awaitTermination()
    return totals.read_stock_totals(spark, f"{folder}/table")


def _read_routed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables_in_place(spark, data_dir, ROUTED_FEEDS).stream(spark)


def _stream_to_destinations(
    spark: SparkSession, data_dir: str, folder: str
) -> TopicFolders:
    destinations = TopicFolders(folder)
    start_routing(
        _read_routed_stream(spark, data_dir), destinations, create_run_config(folder)
    ).awaitTermination()
    return destinations
