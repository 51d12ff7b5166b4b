"""End-to-end service tests with a fake Kafka source and sink. No real broker is used."""

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from clinicrelay.settings import ServiceSettings
from clinicrelay.sources.kafka import KafkaBroker
from clinicrelay.sources.tables import get_trace_table
from clinicrelay.streaming.service import create_broker, start_service
from tests.support import fake_broker
from tests.support.messages import dispensation, make_message

# Dummy broker address and credentials for testing.
SERVERS = "broker.invalid:9092"
LOGIN = 'ScramLoginModule required password="made-up";'
FRESH = dispensation(time="2999-01-01 00:00:00")
STALE = dispensation(time="2001-01-01 00:00:00")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run the service twice against the fake broker and return the broker's data directory."""
    folder = tmp_path_factory.mktemp("broker")

    def make_kafka_record(topic, value, partition=0, offset=0):
        timestamp = datetime(2001, 1, 1, tzinfo=UTC)
        return (
            topic,
            partition,
            offset,
            timestamp,
            b"site",
            value,
            [("trace", b"\x00\xff")],
        )

    ordered_records = [
        make_kafka_record(
            topic,
            make_message(f"F{offset % 3}", place=[topic, partition, offset]).encode(),
            partition,
            offset,
        )
        for offset in range(30)
        for topic in ("rx", "dfz-acks")
        for partition in (0, 1)
    ]
    extra_records = [
        make_kafka_record("profiles", None),
        make_kafka_record(
            "profiles", b'{"msh":{"hmisCode":"B"},"name":"\xff"}', offset=1
        ),
        make_kafka_record("dispensations", FRESH.encode()),
        make_kafka_record("dispensations", STALE.encode(), offset=1),
        make_kafka_record("dfz-dispensations", FRESH.encode()),
    ]
    fake_broker.write_input_records(folder, ordered_records + extra_records)

    spark.dataSource.register(fake_broker.make_fake_connector())
    settings = ServiceSettings(
        "rx",
        "profiles",
        "acks",
        bootstrap_servers=SERVERS,
        jaas_config=LOGIN,
        progress_dir=str(folder / "progress"),
        kafka_options=json.dumps({"folder": str(folder)}),
        group_id_prefix="relay-7",
        time_header="sent",
        trace_dir=str(folder / "trace"),
        trigger_interval="100 milliseconds",
    )
    broker = replace(create_broker(settings), connector="fake_broker")
    for _ in range(2):
        for query in start_service(spark, settings, broker=broker):
            query.processAllAvailable()
            query.stop()
    return folder


@pytest.fixture(scope="module")
def sent(folder):
    return [
        record
        for _, records in fake_broker.load(folder, "sent-*")
        for record in records
    ]


def test_each_subscribed_message_is_sent_once_across_restart(sent):
    assert Counter(record["topic"] for record in sent) == {
        **{f"h-F{i}_m-PR": 40 for i in range(3)},
        **{"h-B_m-PR": 1, "dead-letter": 1, "dispensations-prime": 1},
    }


def test_sent_records_have_expected_keys_values_and_headers(sent):
    by_topic = {
        record["topic"]: (record["key"], record["value"].decode()) for record in sent
    }
    assert by_topic["dispensations-prime"] == (b"site", FRESH)
    assert by_topic["h-B_m-PR"] == (
        b"h-B_m-PR",
        '{"msh":{"hmisCode":"B"},"name":"\ufffd"}',
    )
    expected_headers = [
        {"key": "trace", "value": b"\x00\xff"},
        {"key": "sent", "value": b"978307200000"},
    ]
    assert all(record["headers"] == expected_headers for record in sent)


def test_dead_lettered_and_dropped_messages_are_traced(spark, folder):
    events_df = (
        get_trace_table(str(folder / "trace")).read(spark).select("event", "reason")
    )
    assert sorted(events_df.collect()) == [
        ("dead_lettered", "empty_message"),
        ("dropped", "stale"),
    ]


def test_each_source_partition_is_sent_in_order_by_one_task(folder):
    source_positions_by_task = [
        [
            json.loads(record["value"])["place"]
            for record in records
            if b"place" in record["value"]
        ]
        for _, records in fake_broker.load(folder, "sent-*")
    ]
    assert sorted(filter(None, source_positions_by_task)) == [
        [[topic, partition, offset] for offset in range(30)]
        for topic in ("dfz-acks", "rx")
        for partition in (0, 1)
    ]


def test_clients_use_sasl_and_consumers_start_from_earliest_offset(folder):
    consumers = fake_broker.load(folder, "consumer-*")
    producers = [options for options, _ in fake_broker.load(folder, "sent-*")]
    assert {options["subscribe"] for options in consumers} == {
        "rx,profiles,acks,dfz-rx,dfz-profiles,dfz-acks",
        "dispensations",
    }
    for options in consumers:
        assert (options["startingoffsets"], options["includeheaders"]) == (
            "earliest",
            "true",
        )
        assert options["groupidprefix"] == "relay-7"
    for options in producers:
        assert options["kafka.acks"] == "all" and "topic" not in options
    for options in consumers + producers:
        assert options["kafka.bootstrap.servers"] == SERVERS
        assert options["kafka.sasl.jaas.config"] == LOGIN
        assert options["kafka.sasl.mechanism"] == "SCRAM-SHA-256"


def test_repr_does_not_expose_credentials():
    settings = ServiceSettings(
        "a", "b", "c", bootstrap_servers=SERVERS, jaas_config=LOGIN
    )
    assert "made-up" not in repr(settings) + repr(KafkaBroker(SERVERS, LOGIN))


def test_connector_options_are_serialized_as_strings():
    options_json = (
        '{"startingOffsets": {"rx": {"0": 7}}, "kafka.security.protocol": "SASL_SSL"}'
    )
    settings = ServiceSettings(
        "a",
        "b",
        "c",
        bootstrap_servers=SERVERS,
        jaas_config=LOGIN,
        kafka_options=options_json,
    )
    assert settings.connector_options() == {
        "startingOffsets": '{"rx": {"0": 7}}',
        "kafka.security.protocol": "SASL_SSL",
    }


def test_file_sink_defaults_to_longer_batch_interval_than_kafka_sink():
    kafka_settings = ServiceSettings(
        "a", "b", "c", bootstrap_servers=SERVERS, jaas_config=LOGIN
    )
    assert kafka_settings.batch_interval == "100 milliseconds"
    assert replace(kafka_settings, output_dir="out").batch_interval == "1 minute"
