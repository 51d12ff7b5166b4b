"""Tests for dead-letter handling, using synthetic messages with deliberately malformed payloads."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clinicrelay.operators.dead_letters import (
    summarize_error_patterns,
    sample_rejects,
    unwrap,
)
from clinicrelay.operators.routing import build_dead_letter_table
from clinicrelay.plans.dead_letters import (
    dead_letter_patterns,
    replay_dead_letters,
    sample_dead_letters,
)
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import DEAD_LETTER_BACKLOG, ROUTED_FEEDS, scan_feeds
from tests.support.messages import make_dead_letter, make_message, records
from tests.support.tables import feed, write_tables


def test_unwrap_recovers_original_message_and_error(spark, awkward_dir):
    rejects_df = build_dead_letter_table(scan_feeds(spark, awkward_dir, *ROUTED_FEEDS))
    column_mapping = {"letter": "msg_value", "original": "sent", "error_text": "error"}
    rows = unwrap(rejects_df.withColumnsRenamed(column_mapping)).collect()
    assert len(rows) > 100
    for row in rows:
        assert row.is_letter
        assert (row.original, row.error_text) == (row.sent, row.error.replace('"', "'"))


def test_replay_is_idempotent_and_retries_quarantined_messages(spark, tmp_path):
    valid_message, known_mfl_message, unknown_mfl_message = (
        make_message("A"),
        make_message(None, header={"mflCode": "1"}),
        make_message("#", header={"mflCode": "2"}),
    )
    backlog = records(
        [
            make_dead_letter("Old error", payload)
            for payload in (valid_message, known_mfl_message, unknown_mfl_message)
        ]
        + ["ping"]
    )
    output_dir = str(tmp_path / "out")

    def replay(run_name, mfl_by_hmis_code):
        facility_rows = [
            {"hmis_code": code, "mfl_code": mfl}
            for code, mfl in mfl_by_hmis_code.items()
        ]
        data_dir = write_tables(
            tmp_path / run_name,
            dead_letter_backlog=backlog * 2,
            facilities=facility_rows,
        )
        result_df = replay_dead_letters(spark, data_dir, output_dir).orderBy(
            "msg_offset"
        )
        return result_df.select("outcome", "topic", "original").collect()

    expected = [
        ("routed", "h-A_m-PR", valid_message),
        ("repaired", "h-B_1_m-PR", known_mfl_message),
        ("rejected", None, unknown_mfl_message),
        ("unreadable", None, None),
    ]
    assert replay("first", {"B/1": "1"}) == replay("second", {"B/1": "1"}) == expected
    output_df = TopicFolders(output_dir).read(spark)
    values = [row.msg_value for row in output_df.collect()]
    assert sorted(values) == sorted(
        [valid_message, known_mfl_message, unknown_mfl_message, "ping"]
    )

    expected_after_update = [
        *expected[:2],
        ("repaired", "h-C_m-PR", unknown_mfl_message),
        expected[3],
    ]
    assert replay("third", {"moved": "1", "C": "2"}) == expected_after_update


def test_stratified_sample_is_deterministic_subset_of_each_stratum(spark, awkward_dir):
    feeds_df = scan_feeds(spark, awkward_dir, *ROUTED_FEEDS)
    strata = defaultdict(set)
    sample_ranks = defaultdict(dict)
    for row in build_dead_letter_table(feeds_df).collect():
        strata[row.source_topic, row.reason].add(
            (row.msg_partition, row.msg_offset, row.original)
        )
    sample = sample_dead_letters(spark, awkward_dir, per_stratum=5).collect()
    for topic, reason, rank, stratum_size, *record in sample:
        assert stratum_size == len(strata[topic, reason])
        sample_ranks[topic, reason][tuple(record)] = rank
    for stratum, members in strata.items():
        assert set(sample_ranks[stratum]) <= members
        assert sorted(sample_ranks[stratum].values()) == list(
            range(1, min(5, len(members)) + 1)
        )

    reordered_df = feeds_df.union(feeds_df).orderBy(F.rand(0)).repartition(5)
    assert Counter(sample_rejects(reordered_df, per_stratum=5).collect()) == Counter(
        sample
    )


def test_sample_is_uniform_across_offsets(spark):
    sample = sample_rejects(feed(spark, [None] * 8000), per_stratum=800).collect()
    for get_bucket in (lambda offset: offset // 2000, lambda offset: offset % 4):
        counts = Counter(get_bucket(row.msg_offset) for row in sample)
        assert all(160 <= counts[bucket] <= 240 for bucket in range(4))


def test_classifies_payload_error_types(spark):
    payloads_by_error_type = {
        "sound": [make_message()],
        "missing_code": [make_message(None)],
        "mistyped_header": ['{"msh":[]}'],
        "wrapped_in_array": [f"[{make_message()}]"],
        "encoded_twice": [json.dumps(make_message())],
        "bare_value": ["42"],
        "not_json": ["<error/>"],
        "single_quotes": ["{'msh':{}}"],
        "control_character_in_text": ['{"a":"it\'s, }","b":"x\ny"}'],
        "not_a_number": ['{"a":NaN}'],
        "trailing_comma": ['{"a":"NaN",}'],
        "bad_escape": [r'{"a":"C:\x"}'],
        "cut_short": [
            make_message()[:-1],
            make_message()[:30],
            '{"a":"' + 'x\\"' * 50_000,
        ],
        "other_syntax": ['{"a" 1}'],
    }
    dead_letters = [
        make_dead_letter(error_type, payload)
        for error_type, payloads in payloads_by_error_type.items()
        for payload in payloads
    ]
    patterns_df = summarize_error_patterns(feed(spark, dead_letters)).select(
        "template", "breakage", "letters"
    )
    assert sorted(patterns_df.collect()) == sorted(
        (k, k, len(payloads)) for k, payloads in payloads_by_error_type.items()
    )


def test_groups_dead_letters_by_error_template(spark):
    dead_letters = [
        make_dead_letter(
            f"Bad token\n near position {n}",
            f'{{"msh":{{"sendingApplication":"{sender}"',
        )
        for n, sender in enumerate(["chart/1", "chart/2", "chart/2", "desk/1"], start=8)
    ]
    patterns_by_template = {
        row.template: row
        for row in summarize_error_patterns(
            feed(spark, [*dead_letters, None]), 2
        ).collect()
    }
    assert set(patterns_by_template) == {
        "Bad token near position <n>",
        "(not a letter)",
    }
    pattern = patterns_by_template["Bad token near position <n>"]
    assert (pattern.letters, pattern.share) == (4, 0.8)
    assert (pattern.senders, pattern.top_sender) == (3, "chart/2")
    assert len(json.loads(pattern.examples)) == 2


def test_pattern_counts_sum_to_deduplicated_backlog_count(spark, awkward_dir):
    backlog_count = (
        scan_feeds(spark, awkward_dir, DEAD_LETTER_BACKLOG)
        .dropDuplicates(POSITION_COLUMNS)
        .count()
    )
    assert (
        sum(row.letters for row in dead_letter_patterns(spark, awkward_dir).collect())
        == backlog_count
    )
