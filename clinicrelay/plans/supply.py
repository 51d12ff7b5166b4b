"""Reporting jobs for medication supply planning."""

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.operators import supply
from clinicrelay.plans.inputs import load_ledger_entries
from clinicrelay.sources.tables import read_facilities, read_medications


def monthly_drug_consumption(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report monthly consumption per facility and medication, with its three-month average."""
    return supply.compute_monthly_consumption(
        load_ledger_entries(spark, data_dir, ledger_dir)
    )


def top_medications_by_district(
    spark: SparkSession,
    data_dir: str,
    per_district: int = 5,
    ledger_dir: str | None = None,
) -> DataFrame:
    """List the top medications in each district by patient count."""
    return supply.rank_medications_by_patients(
        load_ledger_entries(spark, data_dir, ledger_dir),
        read_facilities(spark, data_dir),
        read_medications(spark, data_dir),
        per_district,
    )


def facility_reporting_rates(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the monthly share of open facilities that sent dispensations, at three area levels."""
    facilities = read_facilities(spark, data_dir)
    return supply.compute_reporting_rates(
        load_ledger_entries(spark, data_dir, ledger_dir), facilities
    )


def supply_shortfalls(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find dispensed drugs that run out before the next visit, which may indicate stock-outs."""
    return supply.find_shortfalls(load_ledger_entries(spark, data_dir, ledger_dir))


def unusual_quantities(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Flag quantities that are invalid or far above a medication's usual range."""
    return supply.find_quantity_outliers(
        load_ledger_entries(spark, data_dir, ledger_dir)
    )


def frequent_regimens(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find sets of medications that are often dispensed together and must be stocked together."""
    return supply.mine_frequent_regimens(
        load_ledger_entries(spark, data_dir, ledger_dir)
    )
