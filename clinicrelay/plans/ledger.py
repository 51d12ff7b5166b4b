"""Jobs that maintain the dispensation ledger and reconcile it and the prime output with the feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.operators import ledger, reconciliation, repairs
from clinicrelay.operators.eligibility import PRIME_TOPIC
from clinicrelay.plans.inputs import (
    LAST_QUARTER_START,
    read_dispensation_feed,
    load_ledger_entries,
    split_by_arrival,
    get_ledger_table,
)
from clinicrelay.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import ACKS, PRESCRIPTIONS, read_feeds, read_medications
from clinicrelay.storage import resolve_output_folder, scratch_tables


def dispensation_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_from: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Upsert the dispensation feed into a stored table with one row per dispensation.

    Recent messages are loaded first so the table is usable sooner. History is then backfilled,
    keeping the earliest copy of each message. The table also stores the drug lines.
    """
    table = get_ledger_table(spark, resolve_output_folder(spark, output_dir, "ledger"))
    history, recent = split_by_arrival(
        read_dispensation_feed(spark, data_dir), recent_from
    )
    for batch in (recent, history):
        table.merge(
            ledger.build_ledger_entries(batch), ARRIVAL_ORDER, keep_latest=False
        )
    return table.read().select(
        "message_id",
        "received_at",
        "facility_code",
        "patient_guid",
        "art_number",
        "prescription_uuid",
        "dispensed_on",
        "next_visit_on",
        "drug_count",
    )


def backfill_stale_dispensations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a prime folder with dispensations that were dropped only for arriving late.

    ``output_dir`` can be the service's output directory. A new folder is first seeded with the
    forwarded messages. Only IDs missing from the prime topic are backfilled, so the job is
    idempotent. Returns all backfilled messages.
    """
    folders = TopicFolders(
        resolve_output_folder(spark, output_dir, "prime"), fans_out=False
    )
    valid_dispensations = ledger.sound_dispensations(
        read_dispensation_feed(spark, data_dir)
    )
    with scratch_tables(spark) as materialize:
        if folders.is_new(spark):
            valid_dispensations = materialize(valid_dispensations)
            folders.append(valid_dispensations.where(F.isnull("age_hours")))
        repairs.backfill_late_dispensations(folders, valid_dispensations)
    return (
        folders.read(spark)
        .where((F.col("topic") == PRIME_TOPIC) & (F.col("delivered_by") == "backfill"))
        .select("message_id", *POSITION_COLUMNS, "msg_key", "msg_value", "age_hours")
    )


def recover_medication_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing medication IDs for dropped dispensations by warehouse code."""
    return ledger.impute_medication_ids(
        read_dispensation_feed(spark, data_dir), read_medications(spark, data_dir)
    )


def dropped_drug_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each medication's dispensed stock never reaches the prime output."""
    return ledger.summarize_unreported_stock(read_dispensation_feed(spark, data_dir))


def prescription_fulfilment(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report whether each prescription was filled fully, partially or not at all, and when."""
    return reconciliation.compute_fulfilment(
        read_feeds(spark, data_dir, PRESCRIPTIONS),
        load_ledger_entries(spark, data_dir, ledger_dir),
    )


def ack_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile forwarded dispensations with acknowledgements, including unmatched rows of both."""
    return reconciliation.reconcile_acks(
        read_dispensation_feed(spark, data_dir), read_feeds(spark, data_dir, ACKS)
    )
