"""Routing tests using synthetic messages, many of them intentionally malformed."""

from pathlib import Path

import pytest

from clinicrelay.operators.routing import (
    build_dead_letter_table,
    route,
    routed_messages,
)
from clinicrelay.plans.routing import route_messages
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.tables import ROUTED_FEEDS, scan_feeds
from tests.support.messages import make_message
from tests.support.tables import collect_sorted_by_offset, feed

DESTINATION_BY_MESSAGE = {
    '{"msh":{"hmisCode":"5001"},"x":[1]}': "h-5001_m-PR",
    '{"msh":{"hmisCode":" 50/01 "}}': "h-50_01_m-PR",
    '{"msh":{"hmisCode":"A","timestamp":"junk"}}': "h-A_m-PR",
    '{"msh":{"hmisCode":123}}': "h-123_m-PR",
    '{"msh":{"hmisCode":"A"}} junk': "h-A_m-PR",
    '{"msh":{"hmisCode":"A","hmisCode":"B"}}': "h-B_m-PR",
    '{"msh":null,"msh":{"hmisCode":"B"}}': "h-B_m-PR",
    '{"msh":{"hmisCode":"{a}"}}': "h-a_m-PR",
    make_message("A" * 242): f"h-{'A' * 242}_m-PR",
}
REJECTED_MESSAGES_BY_REASON = {
    "empty_message": [None, "", " \t\x01"],
    "parse_error": [
        '{"msh":',
        "nullable",
        '[{"msh":{"hmisCode":"A"}}]',
        "{'msh':{'hmisCode':'A'}}",
        '{"msh":"x"}',
        '{"msh":"x","msh":{"hmisCode":"B"}}',
        '{"msh":{"hmisCode":{"a":1}}}',
        '{"msh":{"hmisCode":"A","messageId":[1]}}',
        '{"msh":{"hmisCode":"A"},"x":NaN}',
    ],
    "missing_header": ["null", "null x", '{"msh":null}', '{"MSH":{"hmisCode":"A"}}'],
    "missing_code": [
        '{"msh":{}}',
        '{"msh":{"mflCode":"7"},"hmisCode":"A"}',
        make_message("  "),
    ],
    "invalid_code": [make_message("#?!"), make_message("\xa0")],
    "invalid_destination": [make_message("A" * 243)],
}


def test_routes_valid_messages_unchanged_to_facility_topic(spark):
    rows = route(feed(spark, DESTINATION_BY_MESSAGE)).collect()
    assert {row.msg_value: row.topic for row in rows} == DESTINATION_BY_MESSAGE
    assert all(row.msg_key == row.topic and row.reason is None for row in rows)


@pytest.mark.parametrize("reason", REJECTED_MESSAGES_BY_REASON)
def test_first_failed_validation_sets_reject_reason(spark, reason):
    rows = route(
        feed(spark, REJECTED_MESSAGES_BY_REASON[reason]), dead_letter_topic="rejects"
    ).collect()
    outcomes = [(row.reason, row.topic, row.msg_key) for row in rows]
    assert outcomes == [(reason, "rejects", "rejects")] * len(
        REJECTED_MESSAGES_BY_REASON[reason]
    )


def test_dead_letters_embed_original_message_verbatim(spark):
    dead_letters = {
        None: '{"error":"Empty message","originalMessage":null}',
        "": '{"error":"Empty message","originalMessage":}',
        '{"a": "%s"}': '{"error":"Missing msh header","originalMessage":{"a": "%s"}}',
        r'{"msh":{"hmisCode":"\""}}': (
            r"""{"error":"Invalid hmisCode: '","originalMessage":{"msh":{"hmisCode":"\""}}}"""
        ),
        r'{"msh":{"hmisCode":"\\"}}': (
            r'{"error":"Invalid hmisCode: \","originalMessage":{"msh":{"hmisCode":"\\"}}}'
        ),
    }
    dead_letters_df = build_dead_letter_table(feed(spark, dead_letters))
    assert dict(dead_letters_df.select("original", "letter").collect()) == dead_letters
    assert [
        row.msg_value
        for row in collect_sorted_by_offset(route(feed(spark, dead_letters)))
    ] == [*dead_letters.values()]


def test_null_message_is_not_routed(spark):
    assert routed_messages(feed(spark, [None, make_message()])).count() == 1


def test_topic_folders_preserve_headers_timestamps_and_positions(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "out")
    topics = {row.topic for row in route_messages(spark, awkward_dir, output).collect()}
    assert {
        folder.name.removeprefix("topic=") for folder in Path(output).glob("topic=*")
    } == topics

    preserved_columns = [*POSITION_COLUMNS, "received_at", "headers"]
    written_df = TopicFolders(output).read(spark).select(*preserved_columns)
    source_df = scan_feeds(spark, awkward_dir, *ROUTED_FEEDS).select(*preserved_columns)
    assert sorted(map(repr, written_df.collect())) == sorted(
        map(repr, source_df.collect())
    )

    with pytest.raises(FileExistsError, match="written to before"):
        route_messages(spark, awkward_dir, output)
