"""Jobs that run the full service on stored feeds and maintain its output.

Jobs resume when rerun with the same ``output_dir``. Only the export requires a new directory.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.operators.eligibility import arrival_clock, classify, forward_eligible
from clinicrelay.operators.facilities import resolve_successors
from clinicrelay.operators.repairs import delivered_by, run_repairs
from clinicrelay.operators.routing import route
from clinicrelay.plans.feeds import ROUTED_TOPICS
from clinicrelay.plans.inputs import LAST_QUARTER_START, split_by_arrival
from clinicrelay.plans.replays import simulate_restart
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.settings import ServiceSettings
from clinicrelay.sources import outbox, tables
from clinicrelay.sources.feed_files import build_tables_glob
from clinicrelay.sources.folders import TopicFolders, traffic_aggregates
from clinicrelay.sources.tables import ALL_FEEDS
from clinicrelay.storage import resolve_output_folder
from clinicrelay.streaming.service import catch_up_service


def run_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run routing and prime forwarding together, and aggregate traffic by source and destination.

    Equivalent to running the ``serve`` command on stored tables.
    """
    folder = resolve_output_folder(spark, output_dir, "service")
    catch_up_service(
        spark, _build_settings(build_tables_glob(data_dir, ALL_FEEDS), folder)
    )
    return (
        TopicFolders(folder)
        .read(spark)
        .groupBy("source_topic", "topic")
        .agg(*traffic_aggregates())
    )


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Stop and restart the full service, and aggregate deliveries by run and source topic."""
    folder = resolve_output_folder(spark, output_dir, "service-resume")
    _run_service_with_restart(spark, data_dir, folder, stop_at)
    return (
        TopicFolders(folder)
        .read(spark)
        .groupBy("run_number", "source_topic")
        .agg(*traffic_aggregates())
    )


def stream_service_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Trace dropped messages, dead letters and facility code cleaning across a service restart.

    Returns one row per event: the message's position, ID and arrival time, plus either the reason
    (with details for parse errors) or the facility code before and after cleaning.
    """
    folder = resolve_output_folder(spark, output_dir, "service-trace")
    trace_dir = f"{folder}/_records/trace"
    _run_service_with_restart(spark, data_dir, folder, stop_at, trace_dir=trace_dir)
    return tables.get_trace_table(trace_dir).read(spark).drop("month_start")


def stream_feed_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Archive every message the service reads, unmodified, across a restart.

    The archive is stored in ``_records/archive`` under the output folder and can serve as
    ``data_dir`` for batch reports. Returns the archived rows with their transport header counts.
    """
    folder = resolve_output_folder(spark, output_dir, "service-archive")
    archive_dir = f"{folder}/_records/archive"
    _run_service_with_restart(spark, data_dir, folder, stop_at, archive_dir=archive_dir)
    archive = tables.get_archive_table(archive_dir).read(spark)
    header_count = F.array_size("headers").alias("header_count")
    return archive.select(
        *POSITION_COLUMNS,
        "received_at",
        "received_on",
        "msg_key",
        "msg_value",
        header_count,
    )


def repair_live_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Replay, backfill and redirect into the service's output folders, before and after a restart.

    Returns every stored message with the process that delivered it.
    """
    folders = TopicFolders(resolve_output_folder(spark, output_dir, "service-repair"))
    dead_letters = tables.scan_feeds(spark, data_dir, tables.DEAD_LETTER_BACKLOG)
    feeds = tables.read_feeds(spark, data_dir, *ALL_FEEDS)
    processed_by_run = {1: split_by_arrival(feeds, stop_at)[0], 2: feeds}
    facilities_df = tables.read_facilities(spark, data_dir)
    successors = resolve_successors(facilities_df)
    for run, files in simulate_restart(
        spark, data_dir, ALL_FEEDS, folders.path, stop_at
    ):
        settings = _build_settings(files.path, folders.path)
        catch_up_service(spark, settings, run.number)
        dispensations = _filter_by_topics(
            processed_by_run[run.number], settings.dispensation_topic
        )
        run_repairs(folders, dead_letters, dispensations, facilities_df, successors)
    return folders.read(spark).select(
        *POSITION_COLUMNS, "topic", "msg_key", "msg_value", delivered_by()
    )


def expire_old_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = datetime(2024, 2, 1),
    retention_days: int = 90,
) -> DataFrame:
    """Stop the service at ``as_of``, delete messages past the retention period, and resume.

    Returns every topic ever written, with statistics for its expired and retained messages.
    """
    folders = TopicFolders(resolve_output_folder(spark, output_dir, "service-expiry"))
    for run, files in simulate_restart(spark, data_dir, ALL_FEEDS, folders.path, as_of):
        catch_up_service(spark, _build_settings(files.path, folders.path), run.number)
        if run.number == 1:
            expired_stats = folders.expire(spark, as_of, timedelta(days=retention_days))
    oldest_received = F.min("received_at").alias("oldest_received")
    retained_stats = (
        folders.read(spark).groupBy("topic").agg(*traffic_aggregates(), oldest_received)
    )
    return expired_stats.join(retained_stats, "topic", "full").fillna(0)


def export_broker_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the service's output to an outbox as broker records, preserving source partition order.

    Returns the records read back from the outbox, with key, value and headers formatted as text.
    """
    folder = resolve_output_folder(spark, output_dir, "outbox")
    settings = _build_settings(data_dir, folder)
    feeds = tables.read_feeds(spark, data_dir, *ALL_FEEDS)
    dispensations = classify(
        _filter_by_topics(feeds, settings.dispensation_topic), arrival_clock()
    )
    routed = route(_filter_by_topics(feeds, *settings.routed_topics))
    outbox.write_outbox(routed.unionByName(forward_eligible(dispensations)), folder)
    return outbox.format_records_as_text(spark.read.parquet(folder))


def _build_settings(source_path: str, output_dir: str) -> ServiceSettings:
    return ServiceSettings(
        *ROUTED_TOPICS,
        source_path=source_path,
        output_dir=output_dir,
        prime_clock="arrival",
    )


def _filter_by_topics(feeds: DataFrame, *topics: str) -> DataFrame:
    return feeds.where(F.col("source_topic").isin(*topics))


def _run_service_with_restart(
    spark: SparkSession, data_dir: str, folder: str, stop_at: datetime, **settings: str
) -> None:
    for run, files in simulate_restart(spark, data_dir, ALL_FEEDS, folder, stop_at):
        catch_up_service(
            spark, replace(_build_settings(files.path, folder), **settings), run.number
        )
