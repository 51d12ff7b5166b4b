"""Check routed messages against the facility list.

These joins do not force a broadcast. Spark broadcasts the list while its stored size is below the
session's auto-broadcast threshold, and otherwise uses a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.graphs import follow_links
from clinicrelay.algorithms.similarity import edit_distance_join
from clinicrelay.functions.codes import clean_code, destination_of
from clinicrelay.functions.text import is_blank
from clinicrelay.operators.routing import assign_destination
from clinicrelay.schemas import DELIVERY_COLUMNS, ENVELOPE_COLUMNS, POSITION_COLUMNS
from clinicrelay.storage import materialize_checkpoint


def build_mfl_code_lookup(facilities: DataFrame) -> DataFrame:
    """Count ``candidates`` per non-blank ``mfl_code``, setting ``only_code`` for unique matches."""
    return (
        facilities.where(~is_blank("mfl_code"))
        .groupBy("mfl_code")
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.min("hmis_code")).alias("only_code"),
        )
    )


def unlisted(routed: DataFrame, facilities: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find unlisted destinations and the nearest listed code within ``max_edits``, if any."""
    listed = facilities.select(
        "hmis_code", clean_code("hmis_code").alias("listed_code")
    )
    unmatched = materialize_checkpoint(
        routed.groupBy("topic", "code")
        .agg(F.count("*").alias("messages"))
        .join(listed, F.col("code") == F.col("listed_code"), "left_anti")
    )
    nearest_matches = (
        edit_distance_join(
            unmatched.select("code"), "code", listed, "listed_code", max_edits
        )
        .groupBy("code")
        .agg(F.min(F.struct("edits", "hmis_code")).alias("nearest"))
    )
    return unmatched.join(nearest_matches, "code", "left").select(
        "topic",
        "messages",
        F.col("nearest.hmis_code").alias("nearest_code"),
        "nearest.edits",
    )


def find_conflicting_codes(routed: DataFrame, facilities: DataFrame) -> DataFrame:
    """Find messages whose ``mfl_code`` matches only facilities other than their destination."""
    valid_code_pairs = facilities.select(
        "mfl_code", clean_code("hmis_code").alias("code")
    )
    return (
        routed.join(valid_code_pairs, ["mfl_code", "code"], "left_anti")
        .join(build_mfl_code_lookup(facilities), "mfl_code")
        .select(
            *POSITION_COLUMNS,
            "message_id",
            "topic",
            "mfl_code",
            "candidates",
            F.col("only_code").alias("expected_code"),
        )
    )


def resolve_successors(facilities: DataFrame) -> DataFrame:
    """Follow each closed facility's successor chain.

    The status is resolved (ends at an open facility), dangling (ends at an unlisted code) or loop.
    """
    edges = facilities.select(
        F.col("hmis_code").alias("node"), F.col("successor_code").alias("target")
    )
    targets = facilities.select(
        F.col("hmis_code").alias("target"), F.isnull("successor_code").alias("is_open")
    )
    is_open = F.col("is_open")
    status = F.when(is_open, "resolved").when(~is_open, "loop").otherwise("dangling")
    return (
        follow_links(edges.where(F.isnotnull("target")))
        .join(targets, "target", "left")
        .select(
            F.col("node").alias("hmis_code"),
            status.alias("status"),
            F.when(is_open, F.col("target")).alias("final_code"),
            F.when(is_open, F.col("hops")).cast("int").alias("hops"),
        )
    )


def filter_routed_to_closed(routed: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the messages routed to a closed facility."""
    # The blank check is logically redundant, since a blank code has no destination. But Spark
    # applies dynamic partition pruning on topic only if the filter is more than a null check.
    closed = facilities.where(F.isnotnull("successor_code") & ~is_blank("hmis_code"))
    closed_topics = closed.select(destination_of("hmis_code").alias("topic"))
    messages = routed.select(*ENVELOPE_COLUMNS, "message_id", "topic")
    return messages.join(closed_topics, "topic", "left_semi")


def redirect(routed_to_closed: DataFrame, successors: DataFrame) -> DataFrame:
    """Build deliveries that send a closed facility's messages, unchanged, to its open successor."""
    topic_mapping = (
        successors.select(
            destination_of("hmis_code").alias("topic"),
            destination_of("final_code").alias("final_topic"),
        )
        .dropna()
        .distinct()
    )
    redirected = assign_destination(
        routed_to_closed.join(topic_mapping, "topic"), "final_topic"
    )
    return redirected.select(*DELIVERY_COLUMNS, F.lit("redirect").alias("delivered_by"))


def with_message_counts(
    successors: DataFrame, routed_to_closed: DataFrame
) -> DataFrame:
    """Add ``messages``: the number of messages still routed to each closed facility."""
    return (
        successors.withColumn("topic", destination_of("hmis_code"))
        .join(routed_to_closed.groupBy("topic").count(), "topic", "left")
        .select(*successors.columns, F.zeroifnull("count").alias("messages"))
    )
