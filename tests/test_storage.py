from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clinicrelay.operators.routing import route
from clinicrelay.plans.streams import compact_destination_folders
from clinicrelay.session import scoped_settings
from clinicrelay.sources import shared_table
from clinicrelay.sources.files import ManagedFolder
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.sources.keyed_table import KeyedTable
from clinicrelay.sources.shared_table import (
    MicroBatch,
    ConcurrentRewriteError,
    SharedTable,
)
from clinicrelay.sources.tables import ROUTED_FEEDS, scan_feeds
from clinicrelay.storage import scratch_tables, get_shared_folder, materialize_parquet
from tests.support.compare import assert_same_rows
from tests.support.messages import make_message
from tests.support.tables import feed


def make_session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_session_stub("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", {}))


def test_materialization_keeps_size_estimates_bounded(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize_parquet(df.join(df, "id"))
    assert df.count() == 10
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10_000


def test_scratch_table_cleanup_preserves_materialized_results(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(10))
        result_df = materialize_parquet(scratch_df)
    assert result_df.count() == 10
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in scratch_df.inputFiles()
    )


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_upserts_replace_rows_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    expected = {}
    for step in range(6):
        updates = {
            "always": step,
            f"once-{step}": step,
            "nullable": None if step % 2 else step,
        }
        table.upsert(pairs(spark, *updates.items()))
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.version() == 5
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2
    table.upsert(pairs(spark, ("always", 5)))
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(int(folder.name[:10]) for folder in tmp_path.iterdir()) == [
        3,
        4,
        5,
        6,
    ]


def test_failed_upsert_is_atomic_and_retryable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, ("a", 1)))
    failing_df = pairs(spark, ("a", 2), ("b", 0)).withColumn(
        "value", (2 / F.col("value")).cast("int")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert (table.version(), table.read().collect()) == (0, [("a", 1)])
    table.upsert(pairs(spark, ("a", 3)))
    assert table.read().collect() == [("a", 3)]
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(pairs(spark, ("a", 4)), version=1)


@pytest.mark.parametrize(("keep_latest", "winner"), [(True, 2), (False, 1)])
@pytest.mark.parametrize("sequence", ["xyx", "yxx"])
def test_merge_is_independent_of_load_order(
    spark, tmp_path, sequence, keep_latest, winner
):
    loads = {
        "x": pairs(spark, ("a", 1), ("b", 5)),
        "y": pairs(spark, ("a", 2), ("c", 7)),
    }
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for name in sequence:
        table.merge(loads[name], ["value"], keep_latest)
    assert sorted(table.read().collect()) == [("a", winner), ("b", 5), ("c", 7)]


def test_skewed_destination_is_written_by_multiple_tasks(spark, tmp_path):
    messages_df = feed(
        spark, [make_message("hot", f"m{i}") for i in range(4000)]
    ).repartition(4)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        TopicFolders(str(tmp_path / "out")).write(route(messages_df))
    assert len(list(tmp_path.glob("out/topic=h-hot_m-PR/*.parquet"))) == 4


def test_append_missing_keeps_new_duplicates_and_never_matches_null_keys(
    spark, tmp_path
):
    def make_deliveries_df(*rows):
        schema = (
            "topic string, source_topic string, msg_partition int, msg_offset bigint"
        )
        return spark.createDataFrame(list(rows), schema)

    folders = TopicFolders(str(tmp_path))
    existing_rows = [("a", "x", 0, 1), ("007", "x", 0, 1)]
    null_key_rows = [(None, "x", 0, 1), ("a", None, 0, 1), ("a", "x", 0, None)]
    new_rows = [("a", "y", 0, 1), ("b", "x", 0, 1), ("b", "x", 0, 1)]
    folders.write(make_deliveries_df(*existing_rows, *null_key_rows))
    folders.append_missing(make_deliveries_df())
    folders.append_missing(make_deliveries_df(*new_rows).limit(0))
    folders.append_missing(
        make_deliveries_df(*existing_rows, *existing_rows, *null_key_rows, *new_rows)
    )
    assert_same_rows(
        folders.read(spark),
        make_deliveries_df(*existing_rows, *null_key_rows, *null_key_rows, *new_rows),
    )


def test_compaction_preserves_all_messages_in_fewer_files(spark, awkward_dir, tmp_path):
    expected_df = route(scan_feeds(spark, awkward_dir, *ROUTED_FEEDS))
    topic_sizes_df = expected_df.groupBy("topic").agg(
        F.count("*"), F.sum(F.octet_length("msg_value"))
    )
    max_file_counts = []
    for target_bytes in (15_000, 1 << 20):
        rows = compact_destination_folders(
            spark, awkward_dir, str(tmp_path), target_bytes
        ).collect()
        assert sorted(row[:3] for row in rows) == sorted(topic_sizes_df.collect())
        for row in rows:
            file_count = len(list((tmp_path / f"topic={row.topic}").glob("*.parquet")))
            assert 1 <= row.files_after == file_count <= row.files_before
        max_file_counts.append(max(row.files_after for row in rows))
        assert_same_rows(spark.read.parquet(str(tmp_path)), expected_df)
    assert max_file_counts[0] > max_file_counts[1] == 1


@pytest.fixture
def table(tmp_path):
    return SharedTable(str(tmp_path), "value int, key string", "key", merge_after=3)


def values(spark, table):
    return sorted(row.value for row in table.read(spark).collect())


def test_append_is_idempotent_per_stream_batch_and_compacts_small_files(
    spark, table, tmp_path
):
    for batch_id in range(4):
        for stream_id in ("one", "other", "one"):
            table.append(pairs(spark, ("a", batch_id)), MicroBatch(stream_id, batch_id))
    assert values(spark, table) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert len(list(tmp_path.glob("key=a/*.parquet"))) == 4


def test_supports_concurrent_appends(spark, table):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda value: table.append(pairs(spark, ("a", value))), range(8)))
    assert values(spark, table) == list(range(8))


def test_interrupted_write_or_rewrite_leaves_table_unchanged(spark, table, monkeypatch):
    def failing_publish(*_):
        raise ConnectionError

    table.write(pairs(spark, ("a", 1), ("b", 2)))
    with monkeypatch.context() as patched:
        patched.setattr(ManagedFolder, "publish", failing_publish)
        with pytest.raises(ConnectionError):
            table.append(pairs(spark, ("a", 3)))
        with pytest.raises(ConnectionError):
            table.delete(spark, F.col("value") == 1)
    assert values(spark, table) == [1, 2] and table.unused_files(spark).count() == 2
    table.delete(spark, F.col("value") == 1)
    assert values(spark, table) == [2]
    with pytest.raises(FileExistsError):
        table.write(pairs(spark, ("a", 1)))


def test_files_from_previous_run_are_only_logically_deleted(spark, table, tmp_path):
    table.write(pairs(spark, ("a", 1), ("a", 2)))
    (old_file,), old_segments = tmp_path.glob("key=a/*.parquet"), table.segments(spark)
    shared_table._managed_segments.pop(table.path)
    table.delete(spark, F.col("value") == 1)
    assert [row.path for row in table.unused_files(spark).collect()] == [
        f"file:{old_file}"
    ]
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(spark, old_segments)
    assert values(spark, table) == [2]


OLD = datetime(2023, 1, 1)
RECENT = datetime(2024, 1, 1)


def make_arrivals_df(spark, *rows):
    return spark.createDataFrame(list(rows), "topic string, received_at timestamp_ntz")


def expire(spark, folders):
    counts_df = folders.expire(spark, RECENT, timedelta(days=90))
    assert counts_df.dtypes == [("topic", "string"), ("expired", "bigint")]
    return sorted(counts_df.collect())


def test_expiry_scans_once_to_count_and_once_to_rewrite(spark, tmp_path, monkeypatch):
    folders = TopicFolders(str(tmp_path))
    folders.write(make_arrivals_df(spark, ("a", OLD), ("a", RECENT), ("b", OLD)))
    rows_read = spark.sparkContext.accumulator(0)
    original_read = TopicFolders.read
    counting_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        TopicFolders,
        "read",
        lambda *args: original_read(*args).where(counting_udf("received_at")),
    )
    assert expire(spark, folders) == [("a", 1), ("b", 1)]
    assert rows_read.value == 2 * 3


def test_expiry_counts_duplicates_and_retains_null_timestamps_and_recent_segments(
    spark, tmp_path
):
    folders = TopicFolders(str(tmp_path))
    assert expire(spark, folders) == []
    recent_rows = [("a", RECENT), ("c", None)]
    retained_rows = [("a", None), ("a", RECENT), ("a", RECENT)]
    folders.append(make_arrivals_df(spark, *recent_rows))
    (recent_segment,) = folders.segments(spark)
    folders.append(make_arrivals_df(spark, ("a", OLD), ("a", OLD), *retained_rows))
    folders.append(make_arrivals_df(spark, ("a", OLD), ("b", OLD)))

    assert expire(spark, folders) == [("a", 3), ("b", 1), ("c", 0)]
    segments = folders.segments(spark)
    assert len(segments) == 2 and recent_segment in segments
    assert expire(spark, folders) == [("a", 0), ("c", 0)]
    assert folders.segments(spark) == segments
    assert_same_rows(
        folders.read(spark), make_arrivals_df(spark, *recent_rows, *retained_rows)
    )
