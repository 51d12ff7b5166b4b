import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from clinicrelay.operators.estimates import (
    estimate_hot_destinations,
    estimate_lag_percentiles,
    estimate_distinct_patients,
)
from clinicrelay.operators.ledger import build_dispensation_facts
from clinicrelay.plans.destinations import approx_hot_destinations
from clinicrelay.plans.feed_health import approx_lag_percentiles
from clinicrelay.plans.inputs import read_dispensation_feed, read_routed_messages
from clinicrelay.plans.patients import approx_patients_served
from clinicrelay.plans.statements import with_shared_ctes
from tests.support.messages import NOON, make_message
from tests.support.tables import connect_duckdb, feed


def test_patient_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    guids_by_group = defaultdict(list)
    for row in build_dispensation_facts(
        read_dispensation_feed(spark, awkward_dir)
    ).collect():
        if row.facility_code and row.patient_guid and row.dispensed_on:
            month = f"{row.dispensed_on:%Y-%m}"
            for group_key in product([row.facility_code, "(all)"], [month, "(all)"]):
                guids_by_group[group_key].append(row.patient_guid)
    expected = [
        (*group_key, len(guids), len(set(guids)))
        for group_key, guids in guids_by_group.items()
    ]
    assert sorted(approx_patients_served(spark, awkward_dir).collect()) == sorted(
        expected
    )


def test_large_patient_counts_are_within_tolerance_and_unaffected_by_duplicates(spark):
    facts_df = spark.range(240_000).selectExpr(
        "concat('F', id % 2) AS facility_code",
        "concat('p', id % 120000) AS patient_guid",
        "if(id < 120000, DATE '2024-01-05', DATE '2024-02-05') AS dispensed_on",
    )
    estimates = estimate_distinct_patients(facts_df).drop("messages").collect()
    for facility, _, patient_count in estimates:
        assert patient_count == pytest.approx(
            120_000 if facility == "(all)" else 60_000, rel=0.03
        )
    duplicated_df = facts_df.union(facts_df.sample(0.5, seed=0)).repartition(7)
    assert sorted(
        estimate_distinct_patients(duplicated_df).drop("messages").collect()
    ) == sorted(estimates)


def assert_close_in_rank(estimate, values, quantile):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    target_rank = quantile * len(values)
    tolerance = 0.005 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def assert_percentiles(row, lags, sizes):
    assert row.messages == len(lags)
    for estimate, quantile in (
        (row.lag_p50, 0.5),
        (row.lag_p90, 0.9),
        (row.lag_p99, 0.99),
    ):
        assert_close_in_rank(estimate, lags, quantile)
    assert_close_in_rank(row.bytes_p99, sizes, 0.99)


def test_lag_percentiles_by_feed_and_month(spark, awkward_dir):
    reference_sql = with_shared_ctes("""
        SELECT source_topic, date_trunc('month', received_at)::DATE,
            list(date_diff('second', message_time, date_trunc('second', received_at))),
            list(strlen(msg_value))
        FROM headed_messages WHERE feed <> 'letters' AND message_time IS NOT NULL GROUP BY ALL
        """)
    groups = {
        row[:2]: row[2:]
        for row in connect_duckdb(awkward_dir).sql(reference_sql).fetchall()
    }
    estimates = approx_lag_percentiles(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for row in estimates:
        assert_percentiles(row, *groups[row[:2]])


def test_lag_percentiles_when_rows_exceed_sketch_capacity(spark):
    rng = random.Random(0)
    lags = [int(rng.lognormvariate(6, 2)) - 50 for _ in range(30_000)]
    payloads = [
        make_message(time=NOON - timedelta(seconds=lag), note="é" * (lag % 97))
        for lag in lags
    ]
    [row] = estimate_lag_percentiles(feed(spark, payloads)).collect()
    assert_percentiles(row, lags, [len(payload.encode()) for payload in payloads])


def assert_heavy_hitters_listed(estimates_df, deliveries_df):
    counts = Counter(
        (time.date().replace(day=1), topic) for time, topic in deliveries_df.collect()
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    estimates = {row[:2]: row for row in estimates_df.collect()}
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.02 * monthly_totals[key[0]]
    }
    assert heavy_hitters <= set(estimates)
    for key, row in estimates.items():
        assert row.month_messages == monthly_totals[row.month_start]
        assert counts[key] >= 0.015 * row.month_messages
        assert abs(row.messages - counts[key]) <= 0.005 * row.month_messages


def test_hot_destinations_by_month(spark, awkward_dir):
    deliveries_df = read_routed_messages(spark, awkward_dir).select(
        "received_at", "topic"
    )
    assert_heavy_hitters_listed(
        approx_hot_destinations(spark, awkward_dir), deliveries_df
    )


def test_hot_destinations_when_topics_exceed_sketch_capacity(spark):
    topic = F.expr(
        "CASE WHEN id % 1000 < 333 THEN 'huge' WHEN id % 1000 < 353 THEN 'on-the-limit' "
        "WHEN id % 1000 < 367 THEN 'too-small' ELSE concat('t', id) END"
    )
    deliveries_df = spark.range(100_000).select(
        F.expr("TIMESTAMP_NTZ '2024-01-05'").alias("received_at"), topic.alias("topic")
    )
    assert_heavy_hitters_listed(estimate_hot_destinations(deliveries_df), deliveries_df)
