"""Jobs for provisioning and maintaining facility destinations."""

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.operators import destinations, estimates, facilities
from clinicrelay.operators.routing import decide_routes
from clinicrelay.plans.inputs import read_routed_messages, read_routed_feeds
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import read_facilities
from clinicrelay.storage import materialize_checkpoint, resolve_output_folder


def destination_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every required destination with its traffic statistics."""
    return destinations.summarize_destinations(read_routed_messages(spark, data_dir))


def approx_hot_destinations(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Estimate which destinations receive a large share of each month's traffic."""
    return estimates.estimate_hot_destinations(
        read_routed_messages(spark, data_dir), min_share
    )


def destination_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations that multiple facility code variants map to, and the main variant."""
    return destinations.find_code_collisions(read_routed_messages(spark, data_dir))


def destination_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination names that would collide on a broker or file system."""
    return destinations.find_name_collisions(read_routed_messages(spark, data_dir))


def destination_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive sequence numbers per destination and flag out-of-order messages."""
    return destinations.build_delivery_log(read_routed_messages(spark, data_dir))


def destination_silences(
    spark: SparkSession, data_dir: str, longer_than_days: int = 3
) -> DataFrame:
    """Find periods exceeding ``longer_than_days`` in which a destination received no messages."""
    return destinations.find_inactive_periods(
        decide_routes(read_routed_feeds(spark, data_dir)), longer_than_days
    )


def unlisted_destinations(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find destinations that match no listed facility, and suggest the closest match."""
    return facilities.unlisted(
        read_routed_messages(spark, data_dir),
        read_facilities(spark, data_dir),
        max_edits,
    )


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially misrouted messages whose two facility codes conflict."""
    return facilities.find_conflicting_codes(
        read_routed_messages(spark, data_dir), read_facilities(spark, data_dir)
    )


def redirect_closed_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Redirect messages for closed facilities to their open successors.

    Returns each closed facility with its resolved successor and the number of messages still routed
    to it. ``output_dir`` can be the service's output directory. Reruns redirect only new messages.
    """
    facilities_df = read_facilities(spark, data_dir)
    successors = facilities.resolve_successors(facilities_df)
    closed_facility_messages = materialize_checkpoint(
        facilities.filter_routed_to_closed(
            read_routed_messages(spark, data_dir), facilities_df
        )
    )
    folders = TopicFolders(resolve_output_folder(spark, output_dir, "redirected"))
    folders.append_missing(facilities.redirect(closed_facility_messages, successors))
    return facilities.with_message_counts(successors, closed_facility_messages)
