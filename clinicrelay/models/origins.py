"""Predict which facility a message belongs to without using its facility code.

Features are categorical values such as the sending site or the clinician. Training counts the
destinations for each feature value. Each feature of a new message then votes for its most frequent
destination, weighted by how often and how consistently the two occurred together.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import with_join_hint
from clinicrelay.functions.columns import most_frequent, let
from clinicrelay.functions.json import non_blank_string
from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators.routing import CODE_REASONS, decide_routes
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.storage import materialize_checkpoint

# Source columns for each feature. Combining site and secondary code disambiguates sites that
# send on behalf of a neighbour, and annexes that share a code.
_FEATURE_KEYS = {
    "site_and_code": ("msg_key", "mfl_code"),
    "site": ("msg_key",),
    "second_code": ("mfl_code",),
    "clinician": ("clinician_id",),
}


def predict_destinations(feeds: DataFrame, holdout_from: datetime) -> DataFrame:
    """Predict a destination for each record that lacks a usable code.

    Training uses the routed records from before ``holdout_from``. Later routed records are returned
    with both predicted and actual destinations so that accuracy can be measured.
    """
    is_routed = F.isnull("reason")
    row_kind = (
        F.when(~is_routed, "unroutable")
        .when(F.col("received_at") >= timestamp_ntz_literal(holdout_from), "holdout")
        .otherwise("training")
    )
    features = [
        F.xxhash64(F.lit(name), *columns).alias(name)
        for name, columns in _FEATURE_KEYS.items()
    ]
    records = materialize_checkpoint(
        decide_routes(feeds, "clinicianId")
        .where(is_routed | F.col("reason").isin(*CODE_REASONS))
        .withColumn("clinician_id", non_blank_string(F.col("body.clinicianId")))
        .select(
            *POSITION_COLUMNS,
            row_kind.alias("row_kind"),
            F.when(is_routed, F.col("destination")).alias("actual_topic"),
            *features,
        )
        .distinct()
    )
    is_training = F.col("row_kind") == "training"
    examples = records.where(is_training).unpivot(
        "actual_topic", list(_FEATURE_KEYS), "kind", "clue"
    )
    model = materialize_checkpoint(_fit_feature_votes(examples, "kind", "clue"))
    # Messages with no matching features fall back to the most frequent destination.
    prior = _fit_feature_votes(records.where(is_training)).scalar()

    with_votes = records.where(~is_training).withColumn("prior", prior)
    for name in _FEATURE_KEYS:
        lookup = (
            model.where(F.col("kind") == name).drop("kind").toDF(name, f"by_{name}")
        )
        with_votes = with_votes.join(with_join_hint(lookup), name, "left")
    votes = F.array_compact(F.array("prior", *[f"by_{name}" for name in _FEATURE_KEYS]))
    prediction = F.inline(F.array(let(votes, _select_winning_vote)))
    return with_votes.select(*POSITION_COLUMNS, "row_kind", "actual_topic", prediction)


def _fit_feature_votes(examples: DataFrame, *keys: str) -> DataFrame:
    """Compute a ``vote`` per key: the most frequent destination and its smoothed probability."""
    probability = F.max("count") / (F.sum("count") + 0.5)
    vote = F.struct(
        most_frequent("actual_topic", "count").alias("topic"),
        probability.alias("belief"),
    )
    return (
        examples.groupBy(*keys, "actual_topic")
        .count()
        .groupBy(*keys)
        .agg(vote.alias("vote"))
    )


def _select_winning_vote(votes: Column) -> Column:
    """Select a topic by weighted vote. Confidence is its top probability times its weight share."""

    def sum_weights(vote_array: Column) -> Column:
        return F.aggregate(
            vote_array, F.lit(0.0), lambda acc, vote: acc - F.log1p(-vote["belief"])
        )

    def score_vote(vote: Column) -> Column:
        support = sum_weights(
            F.filter(votes, lambda other: other["topic"] == vote["topic"])
        )
        confidence = vote["belief"] * F.try_divide(support, sum_weights(votes))
        return F.struct(
            support, confidence.alias("confidence"), vote["topic"].alias("topic")
        )

    def build_prediction(winner: Column) -> Column:
        confidence = F.zeroifnull(winner["confidence"]).alias("confidence")
        return F.struct(winner["topic"].alias("proposed_topic"), confidence)

    return let(F.array_max(F.transform(votes, score_vote)), build_prediction)
