"""Jobs that audit the outcomes of routing and the prime filter."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.functions.times import timestamp_ntz_literal
from clinicrelay.operators import audits
from clinicrelay.plans.inputs import YEAR_END, read_dispensation_feed, read_routed_feeds


def audit_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's messages and destinations by routing outcome."""
    return audits.routing_outcomes(read_routed_feeds(spark, data_dir))


def audit_cleaned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages whose facility code had to be cleaned, so that senders can correct it."""
    return audits.changed_codes(read_routed_feeds(spark, data_dir))


def audit_eligibility(
    spark: SparkSession, data_dir: str, replay_at: datetime = YEAR_END
) -> DataFrame:
    """Count dispensations by their outcome on arrival, and by their outcome in a later replay."""
    return audits.eligibility_outcomes(
        read_dispensation_feed(spark, data_dir), timestamp_ntz_literal(replay_at)
    )


def freshness_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forwarding under age limits from an hour to a month, to help tune the limit."""
    return audits.age_limit_sweep(read_dispensation_feed(spark, data_dir))


def daily_message_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's daily input with its routed, rejected, forwarded and dropped counts."""
    return audits.daily_reconciliation(_load_message_outcomes(spark, data_dir))


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sending sites by message loss rate and report each site's main cause of loss."""
    return audits.rank_sites_by_loss_rate(_load_message_outcomes(spark, data_dir))


def reject_rate_spikes(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Flag the days on which a feed's reject rate exceeds three times its recent baseline."""
    return audits.detect_reject_spikes(
        read_routed_feeds(spark, data_dir), baseline_days
    )


def _load_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.message_outcomes(
        read_routed_feeds(spark, data_dir), read_dispensation_feed(spark, data_dir)
    )
