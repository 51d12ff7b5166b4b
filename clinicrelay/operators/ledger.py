"""Build the deduplicated dispensation ledger and find records missing from the prime output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.functions.codes import clean_code
from clinicrelay.functions.columns import sum_where
from clinicrelay.functions.text import is_blank, null_if_blank
from clinicrelay.functions.times import hours_between, parse_leading_date
from clinicrelay.operators.decoding import (
    decode_dispensations,
    drug_lines,
    filter_valid_messages,
)
from clinicrelay.operators.eligibility import (
    PRIME_TOPIC,
    arrival_clock,
    classify,
    to_prime,
)
from clinicrelay.schemas import ARRIVAL_ORDER, DELIVERY_COLUMNS, POSITION_COLUMNS


def build_dispensation_facts(dispensations: DataFrame) -> DataFrame:
    """Decode parsable dispensations, clean facility codes, parse dates and null out blank ids."""
    id_columns = ("message_id", "patient_guid", "art_number", "prescription_uuid")
    return filter_valid_messages(decode_dispensations(dispensations)).select(
        *ARRIVAL_ORDER,
        *[null_if_blank(name).alias(name) for name in id_columns],
        clean_code("hmis_code").alias("facility_code"),
        parse_leading_date("dispensation_date").alias("dispensed_on"),
        parse_leading_date("next_visit_date").alias("next_visit_on"),
        F.zeroifnull(F.array_size(F.array_compact("drugs"))).alias("drug_count"),
        "drugs",
    )


def build_ledger_entries(dispensations: DataFrame) -> DataFrame:
    """Deduplicate dispensation facts by non-null message id, keeping the earliest arrival."""
    facts_with_id = build_dispensation_facts(dispensations).where(
        F.isnotnull("message_id")
    )
    return first_row_per_key(facts_with_id, ["message_id"], ARRIVAL_ORDER)


def distinct_medication_ids() -> Column:
    """Return the distinct non-blank medication ids in ``drugs`` as a non-null array."""
    medication_ids = F.filter(
        "drugs.medication_id", lambda medication_id: ~is_blank(medication_id)
    )
    return F.coalesce(F.array_distinct(medication_ids), F.array())


def project_stock_fields() -> Column:
    """Prune ``drugs`` to the fields :func:`extract_stock_lines` reads, to reduce shuffle size."""
    return F.arrays_zip("drugs.medication_id", "drugs.quantity_dispensed")


def extract_stock_lines(entries: DataFrame) -> DataFrame:
    """Return the drug lines with a non-blank medication id and a positive dispensed quantity."""
    return drug_lines(entries).where(
        ~is_blank("medication_id") & (F.col("quantity_dispensed") > 0)
    )


def sound_dispensations(
    dispensations: DataFrame, prime_topic: str = PRIME_TOPIC
) -> DataFrame:
    """Build deliveries for dispensations that were valid on arrival, ignoring the age limit.

    ``age_hours`` is set for stale dispensations and null for forwarded ones.
    """
    age_hours = hours_between(F.col("message_time"), F.col("received_at"))
    return (
        classify(dispensations, arrival_clock())
        .where(F.isnull("header_fault") & F.isnull("drug_fault"))
        .withColumn("age_hours", F.when(F.col("reason") == "stale", age_hours))
        .transform(to_prime, prime_topic)
        .select(*DELIVERY_COLUMNS, "age_hours")
    )


def deduplicate_late_dispensations(valid_dispensations: DataFrame) -> DataFrame:
    """Select stale dispensations for backfill, keeping the earliest arrival per message id."""
    late = valid_dispensations.where(F.isnotnull("age_hours") & ~is_blank("message_id"))
    deduplicated = first_row_per_key(late, ["message_id"], ARRIVAL_ORDER)
    return deduplicated.withColumn("delivered_by", F.lit("backfill"))


def impute_medication_ids(
    dispensations: DataFrame, medications: DataFrame
) -> DataFrame:
    """For messages with no medication id, impute each drug line's id from its warehouse code."""
    warehouse_code_lookup = (
        medications.where(~is_blank("msl_drug_id"))
        .groupBy("msl_drug_id")
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.min("medication_id")).alias("medication_id"),
        )
    )
    messages_to_impute = (
        classify(dispensations, arrival_clock())
        .where(F.col("reason") == "no_medication_id")
        .select(*POSITION_COLUMNS, "drugs")
        .dropDuplicates(POSITION_COLUMNS)
    )
    # Each window partition contains the drug lines of a single message.
    is_recovered = (
        F.count("medication_id").over(Window.partitionBy(*POSITION_COLUMNS)) > 0
    )
    return (
        drug_lines(messages_to_impute)
        .drop("medication_id")
        .join(warehouse_code_lookup, "msl_drug_id", "left")
        .select(
            *POSITION_COLUMNS,
            "line_number",
            "msl_drug_id",
            F.zeroifnull("candidates").alias("candidates"),
            "medication_id",
            is_recovered.alias("is_recovered"),
        )
    )


def summarize_unreported_stock(dispensations: DataFrame) -> DataFrame:
    """Aggregate each medication's ledger quantity and the share that was never forwarded."""
    entries = (
        classify(dispensations, arrival_clock())
        .where(~is_blank("message_id"))
        .groupBy("message_id")
        .agg(
            F.min_by(project_stock_fields(), F.struct(*ARRIVAL_ORDER)).alias("drugs"),
            F.every(F.isnotnull("reason")).alias("is_dropped"),
        )
    )
    return (
        extract_stock_lines(entries)
        .groupBy("medication_id")
        .agg(
            F.count("*").alias("drug_lines"),
            F.sum("quantity_dispensed").alias("quantity"),
            F.count_if("is_dropped").alias("dropped_lines"),
            sum_where(F.col("is_dropped"), "quantity_dispensed").alias(
                "dropped_quantity"
            ),
        )
        .withColumn("dropped_share", F.col("dropped_quantity") / F.col("quantity"))
    )
