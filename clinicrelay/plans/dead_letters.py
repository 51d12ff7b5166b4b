"""Jobs that inspect and replay dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.operators import dead_letters, tracing
from clinicrelay.plans.inputs import read_dispensation_feed, read_routed_feeds
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import (
    DEAD_LETTER_BACKLOG,
    read_facilities,
    read_feeds,
    scan_feeds,
)
from clinicrelay.storage import resolve_output_folder


def unwrap_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the error and original payload from each dead letter, even if it is invalid JSON."""
    unwrapped = dead_letters.unwrap(scan_feeds(spark, data_dir, DEAD_LETTER_BACKLOG))
    return unwrapped.select(
        *POSITION_COLUMNS, "is_letter", "error_kind", "error_text", "original"
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stored dead letters, repairing unusable facility codes from the facility list.

    ``output_dir`` can be the service's output directory; undeliverable messages are quarantined
    there. Reruns create no duplicate deliveries, but do deliver quarantined messages that a newer
    facility list repairs. Returns each dead letter's outcome as read back from the topic folders.
    """
    folders = TopicFolders(resolve_output_folder(spark, output_dir, "replay"))
    backlog = scan_feeds(spark, data_dir, DEAD_LETTER_BACKLOG)
    is_replayed = F.col("delivered_by") == "replay"
    is_delivered = F.col("topic") != dead_letters.QUARANTINE_TOPIC
    already_delivered = folders.read(spark).where(is_replayed & is_delivered)
    pending = backlog.join(already_delivered, list(POSITION_COLUMNS), "left_anti")
    folders.append_missing(
        dead_letters.replay(pending, read_facilities(spark, data_dir))
    )

    replayed = (
        folders.read(spark)
        .where(is_replayed)
        .join(backlog, list(POSITION_COLUMNS), "left_semi")
    )
    delivered = replayed.where(is_delivered)
    quarantined = replayed.where(~is_delivered).join(
        delivered, list(POSITION_COLUMNS), "left_anti"
    )
    return delivered.unionByName(quarantined).select(
        *POSITION_COLUMNS,
        "outcome",
        F.when(is_delivered, F.col("topic")).alias("topic"),
        F.when(F.col("outcome") != "unreadable", F.col("msg_value")).alias("original"),
    )


def sample_dead_letters(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of rejects, stratified by feed and reason, for manual review."""
    return dead_letters.sample_rejects(
        read_routed_feeds(spark, data_dir), per_stratum, seed
    )


def dead_letter_patterns(
    spark: SparkSession, data_dir: str, examples: int = 3
) -> DataFrame:
    """Group stored dead letters into recurring error patterns, with a template and examples."""
    return dead_letters.summarize_error_patterns(
        read_feeds(spark, data_dir, DEAD_LETTER_BACKLOG), examples
    )


def diagnose_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error type and location for each unparsable message in the four feeds."""
    return tracing.parse_errors(
        read_routed_feeds(spark, data_dir), read_dispensation_feed(spark, data_dir)
    )
