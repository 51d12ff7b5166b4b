"""Jobs that track patient visits, transfers, identifiers and profiles."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.operators import estimates, patients, profiles
from clinicrelay.operators.ledger import build_dispensation_facts
from clinicrelay.plans.inputs import (
    LAST_QUARTER_START,
    YEAR_END,
    YEAR_START,
    read_dispensation_feed,
    load_ledger_entries,
    split_by_arrival,
)
from clinicrelay.sources.keyed_table import KeyedTable
from clinicrelay.sources.tables import PRESCRIPTIONS, PROFILES, read_feeds
from clinicrelay.storage import resolve_output_folder


def refill_gaps(
    spark: SparkSession,
    data_dir: str,
    today: date = YEAR_END.date(),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Pair each visit with the patient's next visit and flag missed refills."""
    return patients.build_patient_visits(
        load_ledger_entries(spark, data_dir, ledger_dir), today
    )


def patients_in_care(
    spark: SparkSession,
    data_dir: str,
    first_month: date = YEAR_START.date(),
    today: date = YEAR_END.date(),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Count each facility's active and overdue patients at the end of every completed month."""
    last_month = today.replace(day=1) - timedelta(days=1)
    visits = refill_gaps(spark, data_dir, today, ledger_dir)
    return patients.build_monthly_census(visits, first_month, last_month)


def patient_transfers(
    spark: SparkSession,
    data_dir: str,
    today: date = YEAR_END.date(),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Count patient transfers between facilities, inferred from where drugs were dispensed."""
    return patients.count_transfers(refill_gaps(spark, data_dir, today, ledger_dir))


def patient_identity_groups(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Link patient IDs that belong to the same person using shared treatment numbers."""
    return patients.resolve_patient_identities(
        load_ledger_entries(spark, data_dir, ledger_dir)
    )


def approx_patients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patients served per facility and month, with totals over both."""
    return estimates.estimate_distinct_patients(
        build_dispensation_facts(read_dispensation_feed(spark, data_dir))
    )


def upsert_patient_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Upsert the profile feed in two batches into a table of each facility's current profiles.

    A late-arriving profile never overwrites one with a more recent change time.
    """
    table = KeyedTable(
        spark,
        resolve_output_folder(spark, output_dir, "profiles"),
        profiles.PROFILE_KEY,
    )
    for batch in split_by_arrival(
        read_feeds(spark, data_dir, PROFILES), second_load_from
    ):
        table.merge(
            profiles.get_latest_profiles(batch), profiles.CHANGE_ORDER, keep_latest=True
        )
    return table.read().select(
        *profiles.PROFILE_KEY,
        "changed_at",
        "art_number",
        "sex",
        "date_of_birth",
        "care_status"
    )


def patient_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's history of facility, treatment number and care status."""
    return profiles.build_profile_history(read_feeds(spark, data_dir, PROFILES))


def profile_at_prescription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prescription to the facility's patient profile as of its arrival, if any."""
    return profiles.join_profiles_as_of(
        read_feeds(spark, data_dir, PRESCRIPTIONS),
        read_feeds(spark, data_dir, PROFILES),
    )
