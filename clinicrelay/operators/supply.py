"""Supply reports on ledger entries: consumption, reach, reporting rates, shortfalls and regimens."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.itemsets import frequent_itemsets
from clinicrelay.algorithms.lookups import join_lookup
from clinicrelay.algorithms.ordering import (
    exact_percentile,
    top_n_per_key,
    value_distribution,
)
from clinicrelay.functions.codes import clean_code
from clinicrelay.functions.columns import map_lookup
from clinicrelay.functions.text import is_blank
from clinicrelay.functions.times import month_start
from clinicrelay.operators.decoding import drug_lines
from clinicrelay.operators.ledger import (
    distinct_medication_ids,
    project_stock_fields,
    extract_stock_lines,
)
from clinicrelay.storage import materialize_checkpoint

NO_AREA = "(none)"
ALL_AREAS = "(all)"

# Maps the dosing frequency labels that pharmacies use to doses per day.
DOSES_PER_DAY = {
    "daily": 1,
    "od": 1,
    "twice daily": 2,
    "bd": 2,
    "three times daily": 3,
    "tds": 3,
    "8 hourly": 3,
}


def compute_monthly_consumption(entries: DataFrame) -> DataFrame:
    """Compute monthly use per facility and medication, with a three-month average for resupply."""
    group_keys = ("facility_code", "medication_id", "month_start")
    entries_with_month = entries.withColumn(
        "month_start", month_start("dispensed_on")
    ).dropna(subset=["facility_code", "month_start"])
    # Each window partition has at most one row per calendar month.
    three_month_window = (
        Window.partitionBy("facility_code", "medication_id")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(-2, 0)
    )
    return (
        extract_stock_lines(
            entries_with_month.withColumn("drugs", project_stock_fields())
        )
        .groupBy(*group_keys, "message_id", "patient_guid")
        .agg(F.sum("quantity_dispensed").alias("quantity"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("dispensations"),
            F.count_distinct("patient_guid").alias("patients"),
            F.sum("quantity").alias("quantity"),
        )
        .withColumn(
            "three_month_average", F.sum("quantity").over(three_month_window) / 3
        )
    )


def rank_medications_by_patients(
    entries: DataFrame, facilities: DataFrame, medications: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top medications in each district, ranked by distinct patient count."""
    districts = facilities.select(
        clean_code("hmis_code").alias("facility_code"), "district"
    )
    patient_counts = (
        entries.where(F.isnotnull("patient_guid"))
        .join(districts.dropna(), "facility_code")
        .select(
            "district",
            F.explode(distinct_medication_ids()).alias("medication_id"),
            "patient_guid",
        )
        .groupBy("district", "medication_id")
        .agg(F.count_distinct("patient_guid").alias("patients"))
    )
    order_by = [F.desc("patients"), "medication_id"]
    return (
        top_n_per_key(patient_counts, ["district"], order_by, top_n, "district_rank")
        .join(medications, "medication_id", "left")
        .select("district", "district_rank", "medication_id", "drug_name", "patients")
    )


def compute_reporting_rates(entries: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the share of open facilities that sent any dispensation, per month and area."""
    area_keys = ["area_level", "province", "district"]
    province, district = (
        F.coalesce(name, F.lit(NO_AREA)) for name in ("province", "district")
    )
    area_levels = F.stack(
        F.lit(3),
        *(F.lit("district"), province, district),
        *(F.lit("province"), province, F.lit(ALL_AREAS)),
        *(F.lit("country"), F.lit(ALL_AREAS), F.lit(ALL_AREAS)),
    )
    facility_areas = facilities.where(F.isnull("successor_code")).select(
        clean_code("hmis_code").alias("facility_code"), area_levels.alias(*area_keys)
    )
    reports = materialize_checkpoint(
        entries.select(
            month_start("received_at").alias("month_start"), "facility_code"
        ).distinct()
    )
    # Every area gets a row for each month with entries, even if none of its facilities reported.
    expected = (
        facility_areas.groupBy(*area_keys)
        .agg(F.count("*").alias("open_facilities"))
        .withColumn("months", reports.select(F.collect_set("month_start")).scalar())
        .select(F.explode("months").alias("month_start"), *area_keys, "open_facilities")
    )
    reported = (
        reports.join(facility_areas, "facility_code")
        .groupBy("month_start", *area_keys)
        .count()
    )
    return (
        expected.join(reported, ["month_start", *area_keys], "left")
        .select(*expected.columns, F.zeroifnull("count").alias("reporting"))
        .withColumn("reporting_rate", F.col("reporting") / F.col("open_facilities"))
    )


def find_shortfalls(entries: DataFrame) -> DataFrame:
    """Return the drug lines whose quantity, taken as directed, runs out before the next visit."""
    dose = F.col("unit_quantity_per_dose")
    daily_dose = dose * map_lookup(DOSES_PER_DAY, F.lower(F.trim("frequency")))
    return (
        drug_lines(entries)
        .where((F.col("quantity_dispensed") > 0) & (dose > 0) & (dose < math.inf))
        .select(
            "message_id",
            "line_number",
            "facility_code",
            "medication_id",
            F.date_diff("next_visit_on", "dispensed_on").alias("days_needed"),
            F.try_divide("quantity_dispensed", daily_dose).alias("days_supplied"),
        )
        .where(F.col("days_supplied") < F.col("days_needed"))
    )


def find_quantity_outliers(
    entries: DataFrame, min_lines: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Return the drug lines whose quantity is non-positive or a high outlier for the medication.

    A high outlier exceeds ``Q3 + iqr_factor * IQR``, computed from exact quartiles.
    """
    quantity = F.col("quantity")
    lines = materialize_checkpoint(
        drug_lines(entries)
        .withColumnRenamed("quantity_dispensed", "quantity")
        .where(~is_blank("medication_id") & quantity.isNotNull())
        .select("message_id", "line_number", "medication_id", "quantity")
    )
    quartiles = (
        value_distribution(lines.where(quantity > 0), ["medication_id"], "quantity")
        .groupBy("medication_id")
        .agg(
            F.sum("frequency").alias("positive_lines"),
            exact_percentile("quantity", 25).alias("lower_quartile"),
            exact_percentile("quantity", 75).alias("upper_quartile"),
        )
    )
    upper_quartile = F.col("upper_quartile").cast("bigint")
    is_too_high = (F.col("positive_lines") >= min_lines) & (
        quantity
        > upper_quartile + iqr_factor * (upper_quartile - F.col("lower_quartile"))
    )
    flag = F.when(quantity <= 0, "not_positive").when(is_too_high, "too_high")
    return (
        join_lookup(lines, quartiles, ["medication_id"])
        .select(*lines.columns, "lower_quartile", "upper_quartile", flag.alias("flag"))
        .where(F.isnotnull("flag"))
    )


def mine_frequent_regimens(
    entries: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more medications dispensed together.

    A basket is the set of medications in one entry; empty baskets are excluded.
    """
    baskets = materialize_checkpoint(
        entries.groupBy(F.sort_array(distinct_medication_ids()).alias("items")).agg(
            F.count("*").alias("baskets")
        )
    ).where(F.array_size("items") > 0)
    total_baskets = baskets.select(F.sum("baskets")).first()[0] or 0
    return (
        frequent_itemsets(
            baskets, max(min_baskets, math.ceil(total_baskets * min_support))
        )
        .where(F.array_size("itemset") > 1)
        .select(
            F.array_join("itemset", "+").alias("regimen"),
            F.array_size("itemset").alias("regimen_size"),
            "baskets",
            (F.col("baskets") / total_baskets).alias("support"),
        )
    )
