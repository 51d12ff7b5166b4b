"""Shared cluster storage for outputs and intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from clinicrelay.session import scoped_settings
from clinicrelay.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_INTERMEDIATE_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="clinicrelay-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_checkpoint`, but use Parquet, for large or repeatedly joined tables.

    A checkpoint retains Spark's size estimate, and each join multiplies the estimates. After several
    iterations they have millions of digits and planning stalls. Files report their actual size.
    """
    return _write_and_read_parquet(
        df, resolve_output_folder(df.sparkSession, None, "result")
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, parent: str | None = None
) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_parquet` whose tables are deleted on exit.

    Results used outside the block must therefore be collected or materialized first. Tables are
    written to a new directory under ``parent``, which defaults to the shared directory.
    """
    scratch_dir = ManagedFolder(spark, parent or get_shared_folder(spark), "pass")
    table_ids = count()
    try:
        yield lambda df: _write_and_read_parquet(
            df, f"{scratch_dir.path}/{next(table_ids)}"
        )
    finally:
        scratch_dir.remove()


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    with scoped_settings(df.sparkSession, _INTERMEDIATE_WRITE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
