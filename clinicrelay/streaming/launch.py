"""Start streaming queries and await their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clinicrelay.session import scoped_settings
from clinicrelay.sources.shared_table import MicroBatch

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# No job drops late data, so state is never evicted and belongs on disk rather than the heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 3


class Sink(Protocol):
    """A destination for deliveries: topic directories or a broker."""

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None: ...


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and run number settings for a streaming query.

    Checkpoints are stored under ``progress_dir``, and a run resumes from any existing checkpoint.
    With a trigger ``interval`` such as "5 seconds" the query runs until stopped; without one it
    processes all available data and terminates. ``number`` is written with each delivery as
    ``run_number``, so output can be traced to the run that wrote it.
    """

    progress_dir: str
    interval: str | None = None
    number: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start a query, using ``<progress_dir>/<name>`` as its checkpoint location and name."""
        checkpoint_dir = f"{self.progress_dir}/{name}"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        configured_provider = spark.conf.get(_STATE_PROVIDER_SETTING, None)
        with scoped_settings(
            spark, {} if configured_provider else _ROCKSDB_STATE_SETTINGS
        ):
            return (
                writer.trigger(**trigger)
                .queryName(checkpoint_dir)
                .start(checkpointLocation=checkpoint_dir)
            )

    def start_batches(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, MicroBatch], None],
        name: str,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. After a crash, the last batch is replayed to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, MicroBatch(query_id, batch_id))

        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(process_batch),
            name,
        )


def await_all(
    queries: Sequence[StreamingQuery],
    on_batch: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``on_batch`` is called for each batch with input rows. Unlike a listener, it is guaranteed to
    have been called for the final batch before this function returns.
    """
    last_reported_batch = {query.id: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_queries.append(query)
            for progress in query.recentProgress if on_batch else ():
                if (
                    progress.numInputRows
                    and progress.batchId > last_reported_batch[query.id]
                ):
                    last_reported_batch[query.id] = progress.batchId
                    on_batch(progress)
    finally:
        for query in queries:
            query.stop()
