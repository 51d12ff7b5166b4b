"""Patient-level analysis of the ledger: visits, missed refills, transfers and identity resolution.

Entries are first aggregated to one visit per patient and date. Every window partitioned by patient
therefore has at most one row per calendar day, regardless of how many messages share a patient id.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinicrelay.algorithms.graphs import connected_components
from clinicrelay.algorithms.lookups import join_lookup

# A refill counts as missed once it is more than this many days late.
GRACE_DAYS = 28


def visit_window() -> WindowSpec:
    """Return a window partitioned by patient and ordered by visit date."""
    return Window.partitionBy("patient_guid").orderBy("dispensed_on")


def build_patient_visits(entries: DataFrame, today: date) -> DataFrame:
    """Return each visit before ``today`` with its due date, return date and missed-refill flag.

    ``missed`` is null if no return was due, or if it is too soon to tell.
    """
    next_visit = F.max("next_visit_on")
    is_missed = F.when(F.col("days_late") <= GRACE_DAYS, False).when(
        F.date_add("due_on", GRACE_DAYS) < today, True
    )
    return (
        entries.where(F.isnotnull("patient_guid") & (F.col("dispensed_on") < today))
        .groupBy("patient_guid", "dispensed_on")
        .agg(
            F.max_by("facility_code", F.struct("received_at", "message_id")).alias(
                "facility_code"
            ),
            F.when(next_visit > F.col("dispensed_on"), next_visit).alias("due_on"),
        )
        .withColumn("returned_on", F.lead("dispensed_on").over(visit_window()))
        .withColumn("days_late", F.date_diff("returned_on", "due_on"))
        .withColumn("missed", is_missed)
    )


def build_monthly_census(
    visits: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count each facility's active and overdue patients at every month end in the range."""
    # A visit is the patient's latest from its own month through the month before the next visit.
    start = F.trunc(F.greatest("dispensed_on", F.lit(first_month)), "month")
    end = F.trunc(F.least(F.add_months("returned_on", -1), F.lit(last_month)), "month")
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    month_end = F.col("month_end")
    overdue_from = F.date_add("due_on", GRACE_DAYS + 1)
    return (
        visits.dropna(subset=["facility_code", "due_on"])
        .withColumn("month", F.explode(months))
        .withColumn("month_end", F.last_day("month"))
        .groupBy("facility_code", "month_end")
        .agg(
            F.count_if(overdue_from > month_end).alias("active"),
            F.count_if(overdue_from <= month_end).alias("overdue"),
            F.count_if(F.last_day(overdue_from) == month_end).alias("newly_overdue"),
        )
    )


def count_transfers(visits: DataFrame) -> DataFrame:
    """Count facility transfers between consecutive visits, and how many were later reversed."""
    last_origin_visit = F.max("dispensed_on").over(
        Window.partitionBy("patient_guid", "from_code")
    )
    return (
        visits.withColumnRenamed("facility_code", "from_code")
        .where(F.isnotnull("from_code"))
        .withColumn("to_code", F.lead("from_code").over(visit_window()))
        .withColumn("came_back", last_origin_visit > F.col("dispensed_on"))
        .where(F.col("from_code") != F.col("to_code"))
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("patient_guid").alias("patients"),
            F.count_if("came_back").alias("moves_back"),
        )
    )


def resolve_patient_identities(entries: DataFrame) -> DataFrame:
    """Group patient ids into connected components linked by shared ART numbers.

    An ART number without a digit from 1 to 9 is treated as a placeholder and ignored.
    """
    # Patient ids and ART numbers are both nodes, distinguished by a prefix. Linking ids to numbers
    # rather than to each other avoids a quadratic edge count when a number is widely shared.
    guid_node = F.concat(F.lit("g"), "patient_guid")
    art_node = F.when(
        F.col("art_number").rlike("[1-9]"), F.concat(F.lit("n"), "art_number")
    )
    edges = (
        entries.where(F.isnotnull("patient_guid"))
        .select(guid_node.alias("left"), F.coalesce(art_node, guid_node).alias("right"))
        .distinct()
    )
    is_guid = F.col("node").startswith("g")
    components = connected_components(edges).select(
        "component", F.when(is_guid, F.substr("node", F.lit(2))).alias("patient_guid")
    )
    identities = components.groupBy("component").agg(
        F.min("patient_guid").alias("person_id"),
        F.count("patient_guid").alias("guids"),
        F.count_if(F.isnull("patient_guid")).alias("art_numbers"),
    )
    guids = components.where(F.isnotnull("patient_guid"))
    return join_lookup(guids, identities, ["component"]).drop("component")
