"""The relay service, which runs routing and prime forwarding concurrently in one application."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicrelay.functions.columns import map_lookup
from clinicrelay.operators.eligibility import arrival_clock, wall_clock
from clinicrelay.settings import ServiceSettings, SettingsError
from clinicrelay.sources.feed_files import FeedFiles
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.kafka import KafkaBroker
from clinicrelay.sources.tables import DISPENSATIONS, ROUTED_FEEDS
from clinicrelay.storage import SHARED_FOLDER_SETTING
from clinicrelay.streaming.launch import RunConfig, await_all
from clinicrelay.streaming.relay import AuditOutputs, start_prime, start_routing


def start_service(
    spark: SparkSession,
    settings: ServiceSettings,
    catch_up: bool = False,
    run_number: int | None = None,
    broker: KafkaBroker | None = None,
) -> list[StreamingQuery]:
    """Start both queries, each from its checkpoint or, if it has none, the earliest message.

    With ``catch_up`` they terminate after processing all available data. If given, ``broker``
    overrides the broker configured in the settings.
    """
    broker = broker or create_broker(settings)
    source = FeedFiles(settings.source_path) if settings.source_path else broker
    routing_sink = TopicFolders(settings.output_dir) if settings.output_dir else broker
    prime_sink = (
        TopicFolders(settings.output_dir, fans_out=False)
        if settings.output_dir
        else broker
    )
    audit_outputs = AuditOutputs(
        settings.trace_dir, settings.archive_dir, _map_topic_to_feed(settings)
    )
    interval = None if catch_up else settings.batch_interval
    run_config = RunConfig(_get_checkpoint_dir(spark, settings), interval, run_number)

    feeds_df = source.subscribe(spark, settings.routed_topics)
    routing_query = start_routing(
        feeds_df, routing_sink, run_config, settings.dlq_topic, audit_outputs
    )
    try:
        prime_query = start_prime(
            source.subscribe(spark, [settings.dispensation_topic]),
            prime_sink,
            run_config,
            clock=(
                arrival_clock() if settings.prime_clock == "arrival" else wall_clock()
            ),
            max_age_hours=settings.max_age_hours,
            prime_topic=settings.dispensation_prime_topic,
            records=audit_outputs,
        )
    except BaseException:
        routing_query.stop()
        raise
    return [routing_query, prime_query]


def catch_up_service(
    spark: SparkSession, settings: ServiceSettings, run_number: int | None = None
) -> None:
    """Run the service until it has processed all available data."""
    await_all(start_service(spark, settings, catch_up=True, run_number=run_number))


def create_broker(settings: ServiceSettings) -> KafkaBroker:
    """Create a ``KafkaBroker`` from the service settings."""
    return KafkaBroker(
        settings.bootstrap_servers,
        settings.jaas_config,
        options=settings.connector_options(),
        group_id_prefix=settings.group_id_prefix,
        time_header=settings.time_header,
    )


def _map_topic_to_feed(settings: ServiceSettings) -> Column:
    feed_by_topic = dict(zip(settings.routed_topics, 2 * ROUTED_FEEDS))
    return map_lookup(
        {**feed_by_topic, settings.dispensation_topic: DISPENSATIONS},
        F.col("source_topic"),
    )


def _get_checkpoint_dir(spark: SparkSession, settings: ServiceSettings) -> str:
    if settings.progress_dir:
        return settings.progress_dir
    parent_dir = settings.output_dir or spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not parent_dir:
        raise SettingsError(
            f"set PROGRESS_DIR or {SHARED_FOLDER_SETTING} to a lasting folder"
        )
    return f"{parent_dir}/_progress"
