"""File operations on any Spark-supported file system, using Hadoop's API as PySpark has none."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


class ManagedFolder:
    """A folder owned by the current run, with a unique random name.

    The library only ever deletes these folders and the files moved out of them. This class cannot
    touch data that existed before the run or was written by another run.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.id = uuid.uuid4().hex
        self.path = f"{parent}/{prefix}-{self.id}"
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system, self._place = _get_filesystem_and_path(spark, self.path)
        self._moved_out = []

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder."""
        stream = self._system.create(self._new_path(self._place, name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, target: str) -> bool:
        """Atomically rename the folder to ``target``. Return False if the target already exists."""
        target_path = self._new_path(target)
        if self._system.exists(target_path) or not self._system.rename(
            self._place, target_path
        ):
            return False
        # If a concurrent run created the target first, the rename nested this folder inside it.
        nested_path = self._new_path(target_path, self._place.getName())
        published = not self._system.exists(nested_path)
        self._place = target_path if published else nested_path
        self.path = self._place.toString()
        return published

    def spread_into(self, target: str) -> int:
        """Move each subfolder's files to the matching subfolder of ``target`` and return the count.

        The new file names are prefixed with this folder's ``id``.
        """
        fs = self._system
        target_root = self._new_path(target)
        for subfolder in self._children(self._place):
            if (name := subfolder.getName()).startswith(("_", ".")):
                continue
            files = {
                f"{self.id}-{n}.parquet": f
                for n, f in enumerate(self._children(subfolder))
            }
            dest_dir = self._new_path(target_root, name)
            if not fs.exists(dest_dir):
                # Renaming the emptied subfolder is much faster than creating a new folder.
                files = {
                    new_name: self._move(file, self._place, new_name)
                    for new_name, file in files.items()
                }
                fs.rename(subfolder, dest_dir)
            self._moved_out += [
                self._move(file, dest_dir, new_name) for new_name, file in files.items()
            ]
        fs.delete(self._place, True)
        return len(self._moved_out)

    def remove(self) -> None:
        """Delete the folder and any files that were moved out of it."""
        while self._moved_out:
            self._system.delete(self._moved_out.pop(), False)
        self._system.delete(self._place, True)

    def _children(self, path) -> list:
        statuses = self._system.listStatus(path)
        return [statuses[index].getPath() for index in range(len(statuses))]

    def _move(self, file, dest_dir, name: str):
        dest_path = self._new_path(dest_dir, name)
        if not self._system.rename(file, dest_path):
            raise OSError(f"Could not move {file} to {dest_path}")
        return dest_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using Spark's default file system and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def iter_paths_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily iterate over the paths that match a glob pattern, in descending order."""
    return (status.getPath().toString() for status in reversed(_glob(spark, pattern)))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
