from datetime import timedelta

import pytest

from clinicrelay.operators.eligibility import arrival_clock
from clinicrelay.session import scoped_settings
from clinicrelay.sources.feed_files import (
    FeedFiles,
    write_to_landing,
    open_tables_in_place,
)
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.shared_table import SharedTable
from clinicrelay.sources.tables import DISPENSATIONS, ROUTED_FEEDS, scan_feeds
from clinicrelay.streaming import acks, copies, sessions, totals
from clinicrelay.streaming.launch import RunConfig, await_all
from clinicrelay.streaming.relay import start_prime, start_routing
from tests.support.messages import NOON, dispensation, make_message, make_record
from tests.support.tables import append_parquet_file

OLD_TIMESTAMP = NOON - timedelta(days=300)


class FileStreamSource:
    """File-based streaming source. Each ``receive`` call writes one micro-batch of input."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.next_offset = 0
        folder.mkdir()

    def receive(self, *messages, at=NOON):
        rows = [
            make_record(self.next_offset + i, message, received_at=at)
            for i, message in enumerate(messages)
        ]
        self.next_offset += len(rows)
        append_parquet_file(self.folder, rows)
        return rows

    def stream(self, files_per_batch=1):
        return FeedFiles(str(self.folder), files_per_batch).stream(self.spark)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def run(tmp_path):
    return RunConfig(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def remove_last_batch_commit(tmp_path):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max(
        tmp_path.glob("progress/*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_routing_resumes_without_data_loss_or_duplicates(
    spark, inbox, output, tmp_path
):
    folders = TopicFolders(output)

    def run_and_collect_deliveries(run_number):
        run = RunConfig(str(tmp_path / "progress"), number=run_number)
        start_routing(inbox.stream(), folders, run).awaitTermination()
        return sorted(folders.read(spark).select("msg_offset", "run_number").collect())

    inbox.receive(make_message("A"), None)
    assert run_and_collect_deliveries(1) == [(0, 1), (1, 1)]
    remove_last_batch_commit(tmp_path)
    inbox.receive(make_message("A"), at=OLD_TIMESTAMP)
    assert run_and_collect_deliveries(2) == [(0, 1), (1, 1), (2, 2)]
    files_before = set(tmp_path.glob("output/**/*"))
    assert run_and_collect_deliveries(3) == [(0, 1), (1, 1), (2, 2)]
    assert set(tmp_path.glob("output/**/*")) == files_before


def test_stream_writes_skewed_destination_with_multiple_tasks(
    spark, inbox, output, run, tmp_path
):
    for _ in range(4):
        inbox.receive(*[make_message("hot", f"m{i}") for i in range(1000)])
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        start_routing(inbox.stream(4), TopicFolders(output), run).awaitTermination()
    assert len(list(tmp_path.glob("output/topic=h-hot_m-PR/*.parquet"))) > 1


def test_reports_outcome_metrics_per_batch(inbox, output, run):
    inbox.receive(
        dispensation(), dispensation(time=OLD_TIMESTAMP), dispensation(code=None), None
    )
    queries = [
        start_routing(inbox.stream(), TopicFolders(f"{output}/routed"), run),
        start_prime(
            inbox.stream(), TopicFolders(f"{output}/prime"), run, arrival_clock()
        ),
    ]
    await_all(queries)
    outcomes = [
        query.recentProgress[0].observedMetrics["outcomes"].asDict()
        for query in queries
    ]
    assert [{name: n for name, n in counts.items() if n} for counts in outcomes] == [
        {"passed": 2, "missing_code": 1, "empty_message": 1},
        {"passed": 2, "stale": 1, "parse_error": 1},
    ]


def test_query_failure_stops_other_queries(spark, inbox, output, tmp_path):
    inbox.receive(make_message())
    interval_run = RunConfig(str(tmp_path / "progress"), interval="1 second")
    healthy_query = start_routing(inbox.stream(), TopicFolders(output), interval_run)
    failing_writer = (
        inbox.stream()
        .selectExpr("raise_error('sink is down')")
        .writeStream.format("noop")
    )
    with pytest.raises(Exception, match="sink is down"):
        await_all([healthy_query, interval_run.start(spark, failing_writer, "failing")])
    assert not healthy_query.isActive


@pytest.mark.parametrize("tables", [ROUTED_FEEDS, [DISPENSATIONS]])
def test_replays_all_stored_rows_in_multiple_batches(
    spark, sample_dir, output, run, tables
):
    if tables == ROUTED_FEEDS:
        stream_df = open_tables_in_place(spark, sample_dir, tables).stream(spark)
    else:
        stream_df = write_to_landing(
            scan_feeds(spark, sample_dir, *tables), output
        ).stream(spark)
    query = run.start(spark, stream_df.writeStream.format("noop"), "replay")
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == scan_feeds(spark, sample_dir, *tables).count()
    )


def test_deduplication_state_survives_restart(spark, inbox, output, run, tmp_path):
    folders = TopicFolders(f"{output}/delivered")
    original = make_message("A")
    modified = make_message("A", note="same id, other text")
    for messages in ([original, original], [original, modified, None]):
        inbox.receive(*messages)
        copies.start_deduplicated_routing(
            inbox.stream(), folders, run
        ).awaitTermination()
        remove_last_batch_commit(tmp_path)
    assert sorted(row.msg_value for row in folders.read(spark).collect()) == sorted(
        [original, modified]
    )


def test_stateful_stream_writes_one_file_per_destination(inbox, output, run, tmp_path):
    inbox.receive(*[make_message("A", f"m{i}") for i in range(30)])
    copies.start_deduplicated_routing(
        inbox.stream(), TopicFolders(output), run
    ).awaitTermination()
    assert len(list(tmp_path.glob("output/topic=h-A_m-PR/*.parquet"))) == 1


def test_hourly_counts_handle_late_data_and_replayed_batches(
    spark, inbox, output, run, tmp_path
):
    for received_at in (OLD_TIMESTAMP, NOON, OLD_TIMESTAMP):
        inbox.receive(None, at=received_at)
        totals.start_hourly_outcomes(inbox.stream(), output, run).awaitTermination()
        remove_last_batch_commit(tmp_path)
    counts_df = totals.read_hourly_outcomes(spark, output).select(
        "hour_start", "messages"
    )
    assert sorted(counts_df.collect()) == [(OLD_TIMESTAMP, 2), (NOON, 1)]


def test_stock_totals_ignore_duplicates(spark, inbox, output, run, tmp_path):
    for message_ids in (["a", "a"], ["a", "b"]):
        inbox.receive(
            *[dispensation(message_id=message_id) for message_id in message_ids]
        )
        totals.start_stock_totals(inbox.stream(), output, run).awaitTermination()
        remove_last_batch_commit(tmp_path)
    assert totals.read_stock_totals(spark, output).collect() == [
        ("5001", "M1", 2, 60, NOON)
    ]


def test_late_record_merges_two_sessions(spark, inbox, output, run, tmp_path):
    def run_and_collect_sessions():
        sessions.start_upload_sessions(inbox.stream(), output, run).awaitTermination()
        remove_last_batch_commit(tmp_path)
        return sorted(
            sessions.read_upload_sessions(spark, output).drop("site").collect()
        )

    one_pm = NOON + timedelta(hours=1)
    inbox.receive(dispensation())
    inbox.receive(dispensation(time=OLD_TIMESTAMP), at=one_pm)
    assert run_and_collect_sessions() == [
        (NOON, NOON, 1, 1, 0),
        (one_pm, one_pm, 1, 0, 1),
    ]
    inbox.receive(None, at=NOON + timedelta(minutes=30))
    assert run_and_collect_sessions() == [(NOON, one_pm, 3, 1, 1)]


def test_ack_matches_dispensation_regardless_of_processing_delay(
    spark, inbox, output, run, tmp_path
):
    ack_source = FileStreamSource(spark, tmp_path / "answers")
    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=300),
    ]
    for delay in delays:
        ack_source.receive(
            make_message(originalMessageId="d1", status="accepted"), at=NOON + delay
        )
    acks.start_ack_matching(
        inbox.stream(), ack_source.stream(3), output, run
    ).awaitTermination()
    assert acks.read_pairs(spark, output).isEmpty()

    append_parquet_file(inbox.folder, inbox.receive(dispensation(message_id="d1")))
    acks.start_ack_matching(
        inbox.stream(), ack_source.stream(3), output, run
    ).awaitTermination()
    pairs_df = acks.read_pairs(spark, output).select(
        "ack_offset", "wait_seconds", "status"
    )
    assert pairs_df.collect() == [(0, 86_400, "accepted")]


def test_ack_matching_handles_skewed_join_keys_after_restart(
    spark, inbox, output, run, tmp_path
):
    ack_source = FileStreamSource(spark, tmp_path / "answers")
    sent_ids = []
    acked_ids = []

    def process_batch(batch_sent_ids, batch_acked_ids):
        inbox.receive(
            *[dispensation(message_id=message_id) for message_id in batch_sent_ids]
        )
        ack_source.receive(
            *[
                make_message(originalMessageId=message_id)
                for message_id in batch_acked_ids
            ]
        )
        sent_ids.extend(batch_sent_ids)
        acked_ids.extend(batch_acked_ids)
        acks.start_ack_matching(
            inbox.stream(), ack_source.stream(), output, run
        ).awaitTermination()
        remove_last_batch_commit(tmp_path)

    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with scoped_settings(spark, skew_join_conf):
        process_batch(["answered often", "both"], ["sent often", "both", "rare"])
        process_batch(
            ["sent often"] * 3000 + ["both"] * 24 + ["rare"],
            ["answered often", "both"] * 35,
        )

    pairs_df = acks.read_pairs(spark, output)
    assert sorted(pairs_df.select("msg_offset", "ack_offset").collect()) == [
        (offset, ack_offset)
        for offset, sent_id in enumerate(sent_ids)
        for ack_offset, acked_id in enumerate(acked_ids)
        if sent_id == acked_id
    ]
    hot_key_files_df = pairs_df.where("message_id = 'sent often'").select(
        "_metadata.file_name"
    )
    assert hot_key_files_df.distinct().count() > 1


def test_ack_matching_recovers_from_crash_between_writes(
    spark, inbox, output, run, tmp_path, monkeypatch
):
    ack_source = FileStreamSource(spark, tmp_path / "answers")
    original_append = SharedTable.append

    def send_ack_and_match():
        ack_source.receive(make_message(originalMessageId="d1"))
        acks.start_ack_matching(
            inbox.stream(), ack_source.stream(), output, run
        ).awaitTermination()

    def append_and_crash(table, df, batch):
        original_append(table, df, batch)
        raise ConnectionError("lost")

    inbox.receive(dispensation(message_id="d1"))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost"):
        patched.setattr(SharedTable, "append", append_and_crash)
        send_ack_and_match()
    send_ack_and_match()
    assert sorted(
        row.ack_offset for row in acks.read_pairs(spark, output).collect()
    ) == [0, 1]
