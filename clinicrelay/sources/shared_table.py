"""A partitioned Parquet table that supports concurrent appends from streams and batch jobs.

Spark's built-in file sink allows a single streaming writer, and its file log grows without bound.
Here each write is a *segment*: a set of files prefixed with the same random id. A small manifest
records the active segments and each stream's last committed batch. Publishing the next manifest
commits a write atomically, so an interrupted write has no effect, replaying a batch is idempotent,
and a rewrite can replace segments while streams keep appending.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass, field
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import with_join_hint
from clinicrelay.session import scoped_settings
from clinicrelay.sources.files import ManagedFolder, iter_paths_descending, read_text
from clinicrelay.storage import scratch_tables, materialize_parquet

TARGET_FILE_BYTES = 128 << 20

_WRITE_SETTINGS = {
    # Stateful streams disable AQE, but their micro-batches are written as regular batch jobs.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The cost of writing to many partitions depends on file count rather than data size, so even
    # small shuffle partitions are worth a task each.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
_MAX_RETAINED_MANIFESTS = 100
_FILE_METADATA_COLUMNS = ("_metadata.file_name", "_metadata.file_size")

# Segments and manifests that this run wrote and may therefore delete, keyed by table path.
_managed_segments: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)
_managed_manifests: dict[str, list[ManagedFolder]] = defaultdict(list)
_compaction_locks = defaultdict(Lock)


class MicroBatch(NamedTuple):
    """A micro-batch identifier: the query id, which is stable across restarts, and the batch id."""

    stream: str
    number: int


@dataclass
class _Manifest:
    version: int = 0
    # Maps each segment id to its tier, the number of compactions its data has been through.
    segments: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream, -1
        )


class ConcurrentRewriteError(RuntimeError):
    """Another job rewrote the same segments first. Nothing was committed; it is safe to retry."""


@dataclass(frozen=True)
class SharedTable:
    """A manifest-backed table stored under ``<path>/<partition>=<value>/``.

    Set ``fans_out`` when a write spans many partition values. Rows are then rebalanced by the
    partition column first, so that each task does not write a file to every partition. The
    rebalance splits skewed values across tasks according to their size. Once a run has written
    ``merge_after`` segments in a tier it compacts them, so its file count grows logarithmically.

    Replaced files are deleted if this run wrote them, so a read that overlaps a compaction can fail
    and must be retried. Replaced files from earlier runs are no longer read, and
    :meth:`unused_files` lists them for cleanup by a storage administrator.
    """

    path: str
    schema: str
    partition: str
    fans_out: bool = True
    merge_after: int = 16

    def read(
        self, spark: SparkSession, segments: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows. Filters on the partition column use partition pruning."""
        segments = self.segments(spark) if segments is None else segments
        if not segments:
            return spark.createDataFrame([], self.schema).limit(0)
        # Cap listing parallelism; Spark would otherwise launch one task per partition directory.
        listing_tasks = str(spark.sparkContext.defaultParallelism)
        with scoped_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            file_glob = f"{{{','.join(segments)}}}-*"
            return spark.read.schema(self.schema).parquet(
                self.path, pathGlobFilter=file_glob
            )

    def segments(self, spark: SparkSession) -> list[str]:
        """Return the ids of the active segments."""
        return list(self._manifest(spark).segments)

    def is_new(self, spark: SparkSession) -> bool:
        """Return True if no write has been committed yet."""
        return not self._manifest(spark).version

    def write(self, df: DataFrame) -> None:
        """Write a new table. Fail if it already has a commit, to prevent duplicate delivery."""
        if not self.is_new(df.sparkSession):
            raise FileExistsError(f"{self.path} has been written to before")
        self.append(df)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, unless their micro-batch has already been committed."""
        spark = df.sparkSession
        if self._manifest(spark).holds(batch):
            # The batch must still be evaluated for the stream to commit its state and metrics.
            df.write.format("noop").mode("append").save()
            return
        with scoped_settings(spark, _WRITE_SETTINGS):
            self._commit(
                df.hint("rebalance", self.partition) if self.fans_out else df, batch
            )
        self._merge_full_tiers(spark)

    def rewrite(
        self,
        spark: SparkSession,
        segments: Collection[str],
        keep: Column | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
        sizes: DataFrame | None = None,
    ) -> None:
        """Compact the given segments into one, optionally retaining only rows matching ``keep``.

        Each partition's file count is based on its size and capped at its current count, and each
        file is written by a different task. The segments are first scanned for per-partition
        ``files`` and ``bytes`` statistics, unless ``sizes`` provides them as a materialized table.
        """
        if not segments:
            return
        df = self.read(spark, segments)
        target_file_count = F.least(F.ceil(F.col("bytes") / target_file_bytes), "files")
        # Salting by file position distributes even identical rows and is stable across task retries.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        salted_key = F.hash(self.partition).cast("bigint") + F.pmod("_place", "_pieces")
        with scratch_tables(spark, f"{self.path}/_staging") as materialize:
            if sizes is None:
                files_df = df.select(self.partition, *_FILE_METADATA_COLUMNS).distinct()
                sizes = materialize(
                    files_df.groupBy(self.partition).agg(
                        *_file_size_aggregates("file_size")
                    )
                )
            file_counts_df = sizes.select(
                self.partition, target_file_count.alias("_pieces")
            )
            max_file_count = file_counts_df.agg(F.max("_pieces")).first()[0]
            num_tasks = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")), max_file_count
            )
            repartitioned_df = (
                df.withColumn("_place", position_hash)
                .where(F.lit(True) if keep is None else keep)
                .join(with_join_hint(file_counts_df), self.partition)
                .repartitionById(
                    num_tasks, F.pmod(salted_key, F.lit(num_tasks)).cast("int")
                )
            )
            self._commit(repartitioned_df.select(*df.columns), replaced=segments)

    def delete(self, spark: SparkSession, condition: Column) -> DataFrame:
        """Delete the rows matching the condition, rewriting only the affected segments.

        Returns the ``deleted`` row count for each partition that had rows. A single scan computes
        these counts, the segments to rewrite and their sizes.
        """
        segments = self.segments(spark)
        df = self.read(spark, segments)
        deleted_count = F.count_if(condition).alias("deleted")
        if not segments:
            return df.groupBy(self.partition).agg(deleted_count)
        segment_id = F.substring_index("file_name", "-", 1)
        observation = Observation()
        segments_metric = F.collect_set(F.when(F.col("deleted") > 0, segment_id)).alias(
            "segments"
        )
        with scratch_tables(spark, f"{self.path}/_staging") as materialize:
            files_df = materialize(
                df.groupBy(self.partition, *_FILE_METADATA_COLUMNS)
                .agg(deleted_count)
                .observe(observation, segments_metric)
            )
            affected_segments = observation.get["segments"]
            size_aggs = _file_size_aggregates(
                F.when(segment_id.isin(affected_segments), F.col("file_size"))
            )
            totals_df = files_df.groupBy(self.partition).agg(
                F.sum("deleted").alias("deleted"), *size_aggs
            )
            totals_df = materialize_parquet(totals_df)
        self.rewrite(
            spark, affected_segments, keep=~condition.eqNullSafe(True), sizes=totals_df
        )
        return totals_df.select(self.partition, "deleted")

    def unused_files(self, spark: SparkSession) -> DataFrame:
        """Return (path, length, modificationTime) for each orphaned data file.

        These were replaced or never committed. Very recent ones may belong to a write in progress.
        """
        files_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        segment_id = F.regexp_extract("path", r"/(\p{XDigit}{32})-\d+\.parquet$", 1)
        return files_df.where(~segment_id.isin("", *self.segments(spark))).drop(
            "content"
        )

    def _merge_full_tiers(self, spark: SparkSession) -> None:
        # Two streams in the same run must not compact and delete the same files concurrently.
        with _compaction_locks[self.path], suppress(ConcurrentRewriteError):
            segments_by_tier = defaultdict(list)
            for segment_id, tier in self._manifest(spark).segments.items():
                if segment_id in _managed_segments[self.path]:
                    segments_by_tier[tier].append(segment_id)
            for segments in segments_by_tier.values():
                if len(segments) >= self.merge_after:
                    self.rewrite(spark, segments)

    def _manifest(self, spark: SparkSession) -> _Manifest:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        latest_path = next(
            iter_paths_descending(spark, f"{escaped_path}/_manifests/[0-9]*"), None
        )
        return _Manifest(
            **json.loads(
                read_text(spark, f"{latest_path}/table.json") if latest_path else "{}"
            )
        )

    def _commit(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        replaced: Collection[str] = (),
    ) -> None:
        spark = df.sparkSession
        segment = ManagedFolder(spark, f"{self.path}/_staging", "segment")
        try:
            df.write.partitionBy(self.partition).parquet(segment.path)
            has_files = segment.spread_into(self.path)
        except BaseException:
            segment.remove()
            raise

        def update_manifest(manifest: _Manifest) -> None:
            if not manifest.segments.keys() >= set(replaced):
                segment.remove()
                raise ConcurrentRewriteError(self.path)
            tier = max(
                (manifest.segments.pop(replaced_id) + 1 for replaced_id in replaced),
                default=0,
            )
            if has_files and not manifest.holds(batch):
                manifest.segments[segment.id] = tier
            if batch and not manifest.holds(batch):
                manifest.last_batches[batch.stream] = batch.number

        self._publish(spark, update_manifest)
        owned_segments = _managed_segments[self.path]
        if has_files:
            owned_segments[segment.id] = segment
        for replaced_id in owned_segments.keys() & replaced:
            owned_segments.pop(replaced_id).remove()

    def _publish(
        self, spark: SparkSession, update_manifest: Callable[[_Manifest], None]
    ) -> None:
        """Update the latest manifest and publish it as the next version, retrying on conflict."""
        while True:
            manifest = self._manifest(spark)
            update_manifest(manifest)
            manifest.version += 1
            draft = ManagedFolder(spark, f"{self.path}/_manifests", "draft")
            draft.write_text("table.json", json.dumps(vars(manifest)))
            if draft.publish(f"{self.path}/_manifests/{manifest.version:012d}"):
                break
            draft.remove()
        owned_manifests = _managed_manifests[self.path]
        owned_manifests.append(draft)
        if len(owned_manifests) > _MAX_RETAINED_MANIFESTS:
            owned_manifests.pop(0).remove()


def _file_size_aggregates(file_size: Column | str) -> list[Column]:
    """Return file count and total size aggregates over one row per file, ignoring null sizes."""
    return [F.count(file_size).alias("files"), F.sum(file_size).alias("bytes")]
