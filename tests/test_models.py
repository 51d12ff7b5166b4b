"""Test holdout accuracy on the sample tables and model behavior on small or edge-case datasets."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicrelay.models.demand import forecast_demand
from clinicrelay.models.missed_refills import predict_missed_refills
from clinicrelay.models.origins import predict_destinations
from clinicrelay.models.supply_kits import facility_groups
from clinicrelay.operators.patients import build_patient_visits
from clinicrelay.plans import models
from clinicrelay.plans.inputs import load_ledger_entries, read_routed_messages
from clinicrelay.plans.statements import with_shared_ctes
from tests.support.messages import drug, make_message, make_record
from tests.support.tables import (
    collect_sorted_by_offset,
    connect_duckdb,
    make_envelope_df,
    make_ledger_df,
)

TODAY = date(2024, 3, 1)
SCORED_FROM = date(2023, 11, 1)
FIRST_WEEK = date(2024, 1, 29)
HOLDOUT_FROM = datetime(2024, 1, 1)


def select(data_dir, query):
    return connect_duckdb(data_dir).sql(with_shared_ctes(query))


def test_missed_refill_risk_meets_minimum_auc(spark, large_sample_dir):
    scored_pdf = models.predict_missed_refill(spark, large_sample_dir).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    missed = labeled_pdf.missed.astype(bool)
    assert missed.sum() >= 200 and (~missed).sum() >= 1800
    area_under_curve = (
        labeled_pdf.risk.rank()[missed].mean() - (missed.sum() + 1) / 2
    ) / (~missed).sum()
    assert area_under_curve >= 0.65


def test_risk_does_not_depend_on_later_visits(spark, awkward_dir):
    def collect_risk_scores(as_of_date):
        scored_df = predict_missed_refills(
            build_patient_visits(load_ledger_entries(spark, awkward_dir), as_of_date),
            SCORED_FROM,
        )
        return {
            (row.patient_guid, row.dispensed_on): row.risk
            for row in scored_df.collect()
        }

    earlier_scores = collect_risk_scores(date(2023, 12, 15))
    later_scores = collect_risk_scores(TODAY)
    assert earlier_scores and earlier_scores == pytest.approx(
        {visit: later_scores[visit] for visit in earlier_scores}
    )
    due_visits_sql = (
        "SELECT patient_guid, dispensed_on FROM patient_visits WHERE due_on IS NOT NULL"
    )
    visits = select(awkward_dir, due_visits_sql).fetchall()
    assert set(later_scores) == {visit for visit in visits if visit[1] >= SCORED_FROM}


@pytest.mark.parametrize("days", [["2023-12-01"], ["2023-01-01", "2023-12-01"]])
def test_risk_is_valid_with_empty_or_single_class_training_data(spark, days):
    bodies = [
        {"patientGuid": "p", "dispensationDate": day, "nextVisitDate": day[:-2] + "28"}
        for day in days
    ]
    [row] = predict_missed_refills(
        build_patient_visits(make_ledger_df(spark, bodies), TODAY), SCORED_FROM
    ).collect()
    assert 0 <= row.risk <= 1


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_forecast_outperforms_naive_last_week_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weekly_demand_sql = """
        SELECT medication_id, date_trunc('week', dispensed_on)::DATE, count(DISTINCT message_id)
        FROM ledger_lines WHERE is_named AND dispensed_on IS NOT NULL GROUP BY ALL
    """
    demand = Counter(
        {row[:2]: row[2] for row in select(data_dir, weekly_demand_sql).fetchall()}
    )
    rows = models.forecast_drug_demand(spark, data_dir).collect()
    forecast_weeks = [
        FIRST_WEEK + timedelta(weeks=week_offset) for week_offset in range(4)
    ]
    assert sorted(row[:3] for row in rows) == [
        (medication, week, demand[medication, week])
        for medication in sorted(
            {medication for medication, week in demand if week < FIRST_WEEK}
        )
        for week in forecast_weeks
    ]
    assert all(0 <= row.forecast < math.inf for row in rows)
    last_week = FIRST_WEEK - timedelta(weeks=1)
    naive_error = sum(
        abs(row.actual - demand[row.medication_id, last_week]) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.9 * naive_error


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    ledger_df = load_ledger_entries(spark, awkward_dir)
    forecasts = [
        sorted(forecast_demand(input_df, FIRST_WEEK).drop("actual").collect())
        for input_df in (ledger_df, ledger_df.where(F.col("dispensed_on") < FIRST_WEEK))
    ]
    assert forecasts[0] == forecasts[1]


@pytest.mark.parametrize("weeks_of_history", [1, 5, 40])
def test_constant_demand_produces_constant_forecast(spark, weeks_of_history):
    days = [
        FIRST_WEEK - timedelta(weeks=week_offset + 1)
        for week_offset in range(weeks_of_history)
    ]
    ledger_df = make_ledger_df(
        spark, [{"dispensationDate": str(day)} for day in days * 3]
    )
    assert [
        row.forecast for row in forecast_demand(ledger_df, FIRST_WEEK).collect()
    ] == [3] * 4


def test_recent_seasonal_level_shift_is_not_treated_as_trend(spark):
    def simulate_demand(medication, week):
        in_season = medication == "seasonal" and week >= -13
        return round((900 if in_season else 300) * 1.01**week)

    weekly_demand = [
        (
            medication,
            FIRST_WEEK + timedelta(weeks=week),
            simulate_demand(medication, week),
        )
        for medication in ("steady", "seasonal")
        for week in range(-40, 4)
    ]
    ledger_df = spark.createDataFrame(
        weekly_demand, "medication_id string, dispensed_on date, n int"
    ).select(
        "dispensed_on",
        F.array(F.struct("medication_id")).alias("drugs"),
        F.explode(F.sequence(F.lit(1), "n")),
    )
    for row in forecast_demand(ledger_df, FIRST_WEEK).collect():
        assert row.forecast == pytest.approx(row.actual, rel=0.01)


def test_destination_predictions_outperform_per_site_majority_baseline(
    spark, sample_dir
):
    topic_counts_by_site = defaultdict(Counter)
    holdout = []
    routed_df = read_routed_messages(spark, sample_dir).distinct()
    for site, topic, received_at in routed_df.select(
        "msg_key", "topic", "received_at"
    ).collect():
        if received_at < HOLDOUT_FROM:
            topic_counts_by_site[site][topic] += 1
        else:
            holdout.append((site, topic))
    baseline_topics = {
        site: topics.most_common(1)[0][0]
        for site, topics in topic_counts_by_site.items()
        if site
    }

    rows = models.infer_missing_facility(spark, sample_dir).collect()
    assert {row.proposed_topic for row in rows} <= set().union(
        *topic_counts_by_site.values()
    )
    holdout_predictions = [row for row in rows if row.row_kind == "holdout"]
    correct_confidences = [
        row.confidence
        for row in holdout_predictions
        if row.proposed_topic == row.actual_topic
    ]
    incorrect_confidences = [
        row.confidence
        for row in holdout_predictions
        if row.proposed_topic != row.actual_topic
    ]
    assert len(holdout_predictions) == len(holdout) >= 1000
    assert len(correct_confidences) > sum(
        baseline_topics.get(site) == topic for site, topic in holdout
    )
    assert np.mean(correct_confidences) > np.mean(incorrect_confidences) + 0.3


def test_predicts_destination_for_every_record_without_usable_code(spark, awkward_dir):
    reference_sql = """
        SELECT DISTINCT source_topic, msg_partition, msg_offset,
            if(reason IS NULL, 'holdout', 'unroutable'), if(reason IS NULL, topic, NULL)
        FROM routing_decisions
        WHERE status = 'ok' AND (reason IS NOT NULL OR received_at >= TIMESTAMP '2024-01-01')
    """
    rows = models.infer_missing_facility(spark, awkward_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        select(awkward_dir, reference_sql).fetchall()
    )
    assert all(row.proposed_topic and 0 <= row.confidence <= 1 for row in rows)


def test_destination_predictions_use_mfl_code_and_ignore_facility_code(spark):
    def make_site_record(offset, code, mfl_code, site="shared", time=HOLDOUT_FROM):
        payload = make_message(code, header={"mflCode": mfl_code})
        return make_record(offset, payload, received_at=time, key=site)

    training_codes = [("main", "1")] * 9 + [("annex", "2")] * 3
    training_records = [
        make_site_record(offset, *codes, time=datetime(2023, 5, 1))
        for offset, codes in enumerate(training_codes)
    ]
    test_records = [
        make_site_record(20, None, "2"),
        make_site_record(21, "annex", "1"),
        make_site_record(22, "#", "3", site="new"),
    ]
    rows = collect_sorted_by_offset(
        predict_destinations(
            make_envelope_df(spark, training_records + test_records), HOLDOUT_FROM
        )
    )
    assert [row.proposed_topic for row in rows] == [
        "h-annex_m-PR",
        "h-main_m-PR",
        "h-main_m-PR",
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_facilities_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    drug_lines_sql = """
        SELECT facility_code, drug_class FROM ledger_lines JOIN medications USING (medication_id)
    """
    counts = select(data_dir, drug_lines_sql).df().value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    clusters_pdf = (
        models.cluster_facilities(spark, data_dir).toPandas().set_index("facility_code")
    )
    assert clusters_pdf.drug_lines.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}

    class_shares = counts.div(counts.sum(axis=1), axis=0).loc[clusters_pdf.index]
    centroids = class_shares.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(class_shares.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        clusters_pdf.centre_distance,
        distances[range(len(clusters_pdf)), clusters_pdf.cluster_id],
    )
    assert np.allclose(clusters_pdf.centre_distance, distances.min(axis=1))
    assert (clusters_pdf.centre_distance**2).sum() <= 0.65 * (
        (class_shares - class_shares.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("distinct_mixes", [1, 3])
def test_cluster_count_is_capped_by_distinct_drug_mixes(spark, distinct_mixes):
    medications_df = spark.createDataFrame(
        [(f"M{n}", f"class {n}") for n in range(3)],
        "medication_id string, drug_class string",
    )
    bodies = [
        {"code": f"F{n}", "dispensedDrugs": [drug(f"M{n % distinct_mixes}")] * (10 + n)}
        for n in range(6)
    ]
    rows = facility_groups(make_ledger_df(spark, bodies), medications_df).collect()
    assert len({row.cluster_id for row in rows}) == distinct_mixes
    assert [row.centre_distance for row in rows] == [0] * 6
