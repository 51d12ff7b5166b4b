"""The two core streaming queries: routing to facilities, and forwarding to the prime output.

Both are stateless. Each reports per-batch outcome counts in its query progress, as the observed
metrics named ``outcomes``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clinicrelay.functions.letters import ERROR_TEXTS
from clinicrelay.operators.eligibility import (
    DROP_REASONS,
    MAX_AGE_HOURS,
    PRIME_TOPIC,
    classify,
    forward_eligible,
)
from clinicrelay.operators.routing import (
    DEAD_LETTER_TOPIC,
    build_deliveries,
    decide_routes,
)
from clinicrelay.operators.tracing import dispensation_events, routing_events
from clinicrelay.schemas import ENVELOPE_COLUMNS
from clinicrelay.sources.shared_table import MicroBatch, SharedTable
from clinicrelay.sources.tables import (
    to_archive_rows,
    get_archive_table,
    get_trace_table,
)
from clinicrelay.storage import scratch_tables
from clinicrelay.streaming.launch import RunConfig, Sink

_OUTCOMES_OBSERVATION = "outcomes"
_CLASSIFIED_COLUMNS = (*ENVELOPE_COLUMNS, "message_id", "reason")

Transform = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditOutputs:
    """Optional audit outputs for a query. Enabling them does not affect deliveries.

    The trace table gets a row for each dropped or dead-lettered message and for each cleaned
    facility code. The archive gets every input message, unmodified; ``feed_of`` maps a message to
    the name of its feed table.
    """

    trace_dir: str | None = None
    archive_dir: str | None = None
    feed_of: Column | None = None


def start_routing(
    feeds_df: DataFrame,
    sink: Sink,
    run_config: RunConfig,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
    records: AuditOutputs = AuditOutputs(),
) -> StreamingQuery:
    """Route each message in a stream to its facility's destination or the dead-letter topic."""
    classified_df = decide_routes(feeds_df).select(
        *_CLASSIFIED_COLUMNS, "hmis_code", "code", "destination"
    )
    handler = _make_batch_handler(
        sink,
        run_config,
        records,
        lambda df: build_deliveries(df, dead_letter_topic),
        routing_events,
    )
    return run_config.start_batches(
        _observe_outcome_counts(classified_df, ERROR_TEXTS), handler, "routing"
    )


def start_prime(
    dispensations_df: DataFrame,
    sink: Sink,
    run_config: RunConfig,
    clock: Column | None = None,
    max_age_hours: int = MAX_AGE_HOURS,
    prime_topic: str = PRIME_TOPIC,
    records: AuditOutputs = AuditOutputs(),
) -> StreamingQuery:
    """Forward the dispensations that are eligible at ``clock``, by default the wall clock."""
    classified_df = classify(dispensations_df, clock, max_age_hours).select(
        *_CLASSIFIED_COLUMNS
    )
    handler = _make_batch_handler(
        sink,
        run_config,
        records,
        lambda df: forward_eligible(df, prime_topic),
        dispensation_events,
    )
    return run_config.start_batches(
        _observe_outcome_counts(classified_df, DROP_REASONS), handler, "prime"
    )


def log_outcomes(progress: StreamingQueryProgress) -> None:
    """Log a batch's outcome counts. Message content, which is patient data, is never logged."""
    if _OUTCOMES_OBSERVATION in progress.observedMetrics:
        counts = progress.observedMetrics[_OUTCOMES_OBSERVATION].asDict()
        summary = " ".join(
            f"{outcome}={count}" for outcome, count in counts.items() if count
        )
        logger.info("%s batch %d: %s", progress.name, progress.batchId, summary)


def _make_batch_handler(
    sink: Sink,
    run_config: RunConfig,
    records: AuditOutputs,
    to_deliveries: Transform,
    to_trace_events: Transform,
) -> Callable[[DataFrame, MicroBatch], None]:
    """Build a handler that writes all outputs while reading and classifying each batch only once."""

    def deliver(judged: DataFrame, batch: MicroBatch) -> None:
        deliveries_df = to_deliveries(judged).withColumn(
            "run_number", F.lit(run_config.number).cast("int")
        )
        sink.append(deliveries_df, batch)

    def audit_and_deliver(judged: DataFrame, batch: MicroBatch) -> None:
        staging = f"{records.archive_dir or records.trace_dir}/_staging"
        with _materialize_batch(judged, sink, staging) as judged:
            if records.archive_dir:
                get_archive_table(records.archive_dir).append(
                    to_archive_rows(judged, records.feed_of), batch
                )
            if records.trace_dir:
                get_trace_table(records.trace_dir).append(
                    to_trace_events(judged), batch
                )
            deliver(judged, batch)

    return audit_and_deliver if records.archive_dir or records.trace_dir else deliver


@contextmanager
def _materialize_batch(
    judged: DataFrame, sink: Sink, staging: str
) -> Iterator[DataFrame]:
    """Materialize a classified batch for reuse across multiple outputs.

    For file sinks it is staged as Parquet, which is read back in splits of bounded size. For a
    broker it is cached as read, because each source partition must be written in order by one task.
    """
    if isinstance(sink, SharedTable):
        with scratch_tables(judged.sparkSession, staging) as materialize:
            yield materialize(judged)
    else:
        try:
            yield judged.persist()
        finally:
            judged.unpersist()


def _observe_outcome_counts(judged: DataFrame, reasons: Iterable[str]) -> DataFrame:
    return judged.observe(
        _OUTCOMES_OBSERVATION,
        F.count_if(F.isnull("reason")).alias("passed"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons],
    )
