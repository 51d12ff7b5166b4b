"""Jobs that train models on the feeds. Predictive jobs return actuals alongside predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.models.demand import forecast_demand
from clinicrelay.models.missed_refills import predict_missed_refills
from clinicrelay.models.origins import predict_destinations
from clinicrelay.models.supply_kits import facility_groups
from clinicrelay.operators.patients import build_patient_visits
from clinicrelay.plans.inputs import YEAR_END, load_ledger_entries, read_routed_feeds
from clinicrelay.sources.tables import read_medications


def predict_missed_refill(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = date(2023, 11, 1),
    today: date = YEAR_END.date(),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Score recent visits by the risk of missing the next refill, to support early follow-up."""
    return predict_missed_refills(
        build_patient_visits(load_ledger_entries(spark, data_dir, ledger_dir), today),
        scored_from,
    )


def forecast_drug_demand(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 1, 29),
    horizon_weeks: int = 4,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Forecast weekly dispensations per medication, starting from ``first_week`` (a Monday)."""
    return forecast_demand(
        load_ledger_entries(spark, data_dir, ledger_dir), first_week, horizon_weeks
    )


def infer_missing_facility(
    spark: SparkSession, data_dir: str, holdout_from: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Predict destinations for messages without a usable facility code."""
    return predict_destinations(read_routed_feeds(spark, data_dir), holdout_from)


def cluster_facilities(
    spark: SparkSession, data_dir: str, groups: int = 4, ledger_dir: str | None = None
) -> DataFrame:
    """Cluster facilities by their mix of drug classes to plan standard supply kits."""
    medications = read_medications(spark, data_dir)
    return facility_groups(
        load_ledger_entries(spark, data_dir, ledger_dir), medications, groups
    )
