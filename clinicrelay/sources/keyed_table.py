"""A merge-on-read table on plain Parquet that holds one row per key and supports upserts.

An upsert writes only the changed rows, to a new versioned folder, so its cost does not grow with
the table. A folder is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write
has no effect. Changes are periodically compacted into a new snapshot to keep reads cheap.
Each compaction deletes this run's folders superseded by the previous one, giving readers time
to finish. Folders from earlier runs with versions below the latest snapshot are safe to expire.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.sources.files import ManagedFolder, exists, iter_paths_descending

_VERSION_COLUMN = "table_version"

# Folders written by this run, by table path and version. The run may delete only these.
_managed_folders: dict[str, dict[int, ManagedFolder]] = defaultdict(dict)


class _Commit(NamedTuple):
    version: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at ``path``. Keys must not be null, and only one job may write at a time."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    fold_after: int = 20

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there are no commits."""
        commits = self._live_commits()
        return commits[-1].version if commits else -1

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        snapshot = self.spark.read.parquet(commits[0].folder)
        if len(commits) == 1:
            return snapshot.drop(_VERSION_COLUMN)
        changes = self.spark.read.schema(snapshot.schema).parquet(
            *[commit.folder for commit in commits[1:]]
        )
        if len(commits) > 2:
            value_columns = [name for name in snapshot.columns if name not in self.keys]
            latest_values = [
                F.max_by(name, _VERSION_COLUMN).alias(name) for name in value_columns
            ]
            changes = changes.groupBy(*self.keys).agg(*latest_values)
        return self._overlay(snapshot, changes).drop(_VERSION_COLUMN)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically insert or replace rows. ``df`` must have one row per key.

        A stream can pass its batch ID as ``version`` to track which batches have been applied.
        """
        commits = self._live_commits()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self.path} is already at version {next_version - 1}")
        should_compact = len(commits) > self.fold_after
        if should_compact:
            df = self._overlay(self.read(), df)
        commit_type = "snapshot" if should_compact or not commits else "changes"
        folder = ManagedFolder(self.spark, self.path, f"{version:010d}-{commit_type}")
        writer = df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(folder.path)

        owned_folders = _managed_folders[self.path]
        owned_folders[version] = folder
        if should_compact:
            for superseded_version in [
                v for v in owned_folders if v < commits[0].version
            ]:
                owned_folders.pop(superseded_version).remove()

    def merge(
        self, incoming: DataFrame, order_by: Sequence[str], keep_latest: bool
    ) -> None:
        """Upsert incoming rows, one per key, that are new or outrank stored rows by ``order_by``.

        Merging is idempotent, and the result does not depend on the order of the loads.
        """
        if self.version() >= 0:
            rank = F.struct(*order_by)
            stored = self.read().select(*self.keys, rank.alias("stored_rank"))
            should_update = (
                rank > F.col("stored_rank")
                if keep_latest
                else rank < F.col("stored_rank")
            )
            incoming = (
                incoming.join(stored, list(self.keys), "left")
                .where(F.isnull("stored_rank") | should_update)
                .select(*incoming.columns)
            )
        self.upsert(incoming)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes, list(self.keys), "left_anti")
        return unchanged.unionByName(changes).select(*base.columns)

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot commit, followed by all later change commits."""
        commits = []
        for folder in iter_paths_descending(self.spark, f"{self.path}/[0-9]*-*-*"):
            if exists(self.spark, f"{folder}/_SUCCESS"):
                version, commit_type, _ = folder.rpartition("/")[2].split("-")
                commits.insert(0, _Commit(int(version), folder))
                if commit_type == "snapshot":
                    break
        return commits
