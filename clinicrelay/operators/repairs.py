"""Repair failed deliveries by appending them to the service's topic folders.

Repairs are idempotent and safe to rerun after an interruption. The service may run concurrently,
but only one repair may run at a time. Existing messages are never updated or deleted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.operators import dead_letters, facilities, ledger
from clinicrelay.operators.eligibility import arrival_clock, prefilter_stale
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders


def run_repairs(
    folders: TopicFolders,
    dead_letter_backlog: DataFrame,
    dispensations: DataFrame,
    facility_list: DataFrame,
    successors: DataFrame | None = None,
) -> None:
    """Replay dead letters, backfill late dispensations, and then redirect from closed facilities.

    The redirect runs last so that it includes replayed messages. It copies each record once, even
    if the service stored duplicates. Repairs using the same facility list can share ``successors``,
    precomputed by :func:`clinicrelay.operators.facilities.resolve_successors`.
    """
    replayed = dead_letters.replay(dead_letter_backlog, facility_list)
    folders.append_missing(
        replayed.where(F.col("topic") != dead_letters.QUARANTINE_TOPIC)
    )

    backfill_late_dispensations(
        folders,
        ledger.sound_dispensations(prefilter_stale(dispensations, arrival_clock())),
    )

    successors = (
        facilities.resolve_successors(facility_list)
        if successors is None
        else successors
    )
    delivered = folders.read(facility_list.sparkSession).where(
        delivered_by() != "redirect"
    )
    routed_to_closed = facilities.filter_routed_to_closed(delivered, facility_list)
    redirected = facilities.redirect(routed_to_closed, successors)
    folders.append_missing(
        first_row_per_key(redirected, ["topic", *POSITION_COLUMNS], ["received_at"])
    )


def backfill_late_dispensations(
    folders: TopicFolders, valid_dispensations: DataFrame
) -> None:
    """Append the earliest late dispensation for each message id missing from the prime topic."""
    folders.append_missing(
        ledger.deduplicate_late_dispensations(valid_dispensations),
        ["topic", "message_id"],
    )


def delivered_by() -> Column:
    """Return the process that wrote a stored delivery: service, replay, backfill or redirect."""
    return F.coalesce("delivered_by", F.lit("service")).alias("delivered_by")
