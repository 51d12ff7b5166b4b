"""Physical plan checks for performance at scale: one JSON parse, minimal shuffles, pruned scans."""

import re

import pytest

from clinicrelay.functions.text import digest
from clinicrelay.operators.eligibility import arrival_clock, classify, forward_eligible
from clinicrelay.operators.ledger import (
    deduplicate_late_dispensations,
    build_ledger_entries,
    sound_dispensations,
)
from clinicrelay.operators.reconciliation import acknowledgements
from clinicrelay.operators.routing import route, routed_messages
from clinicrelay.plans.audits import audit_routing
from clinicrelay.plans.dead_letters import sample_dead_letters
from clinicrelay.plans.feed_health import partition_health
from clinicrelay.plans.feeds import scan_routing_feeds
from clinicrelay.plans.inputs import YEAR_END, read_dispensation_feed, split_by_arrival
from clinicrelay.plans.models import infer_missing_facility
from clinicrelay.session import scoped_settings
from clinicrelay.sources.tables import DISPENSATIONS, PARSE_TASKS_SETTING, read_feeds
from clinicrelay.streaming.copies import deduplicate_stream
from tests.support.compare import get_physical_plan


def forward(messages):
    return forward_eligible(classify(messages, arrival_clock()))


def count_json_parses(plan):
    return len(re.findall(r"from_json\([^#]*msg_value#", plan))


def get_scanned_columns(df):
    scan_output = re.search(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))[1]
    return set(re.findall(r"(\w+)#", scan_output))


@pytest.mark.parametrize("stage", [route, routed_messages, forward, acknowledgements])
def test_core_stages_parse_once_without_shuffle_or_python_udfs(
    spark, sample_dir, stage
):
    plan = get_physical_plan(stage(read_dispensation_feed(spark, sample_dir)))
    assert plan.count("FileScan") == 1
    assert count_json_parses(plan) == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_scans_prune_unused_columns(spark, sample_dir):
    assert get_scanned_columns(audit_routing(spark, sample_dir)) == {
        "topic",
        "msg_value",
    }
    assert "headers" not in get_scanned_columns(partition_health(spark, sample_dir))


def test_topic_and_time_filters_are_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(topic" in get_physical_plan(
        scan_routing_feeds(spark, sample_dir)
    )
    before_cutoff_df, _ = split_by_arrival(
        read_dispensation_feed(spark, sample_dir), YEAR_END
    )
    assert "LessThan(received_at" in get_physical_plan(
        build_ledger_entries(before_cutoff_df)
    )


def test_ledger_deduplicates_before_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        build_ledger_entries(read_dispensation_feed(spark, sample_dir))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_backfill_parses_once_and_deduplicates_late_messages_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        deduplicate_late_dispensations(
            sound_dispensations(read_dispensation_feed(spark, sample_dir))
        )
    )
    assert count_json_parses(plan) == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_stream_prefilters_duplicates_by_digest_before_single_shuffle(
    spark, sample_dir
):
    routed_df = routed_messages(read_dispensation_feed(spark, sample_dir))
    plan = get_physical_plan(
        deduplicate_stream(
            routed_df.withColumn("content", digest("msg_value")), "content"
        )
    )
    assert count_json_parses(plan) == plan.count("Exchange") == 1
    assert re.search(r"(?s)Exchange.*ArrowEvalPython \[is_first\(content#\d+\)", plan)


def test_dead_letter_sample_fetches_payloads_without_parsing_or_shuffling_unsampled_rows(
    spark, sample_dir
):
    plan = get_physical_plan(sample_dead_letters(spark, sample_dir))
    join_subplan = plan.partition("BroadcastHashJoin")[2]
    assert (
        not count_json_parses(plan)
        and "FileScan" in join_subplan
        and " Exchange" not in join_subplan
    )


def test_facility_inference_broadcasts_feature_lookups_without_explode_or_shuffle_by_offset(
    spark, sample_dir
):
    plan = get_physical_plan(infer_missing_facility(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 4 and "explode" not in plan
    assert not re.search("Exchange hashpartitioning.*msg_offset", plan)


def test_feeds_are_repartitioned_only_when_configured(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        read_feeds(spark, sample_dir, DISPENSATIONS)
    )
    with scoped_settings(spark, {PARSE_TASKS_SETTING: "5"}):
        plan = get_physical_plan(read_feeds(spark, sample_dir, DISPENSATIONS))
    assert "RoundRobinPartitioning(5)" in plan
