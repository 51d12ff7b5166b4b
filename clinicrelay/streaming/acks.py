"""Match forwarded dispensations with their acknowledgements as both arrive.

The query does not use Spark's state store. Each record is stored once, as a narrow row in a table
partitioned by week, and each micro-batch joins its new records to the other side's records from the
same or adjacent days. This is a regular batch join with skew handled on each execution, so no
persisted state depends on the key distribution.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicrelay.functions.times import hours_interval, seconds_between
from clinicrelay.operators.reconciliation import acknowledgements, filter_expecting_ack
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.shared_table import MicroBatch, SharedTable
from clinicrelay.storage import scratch_tables
from clinicrelay.streaming.launch import RunConfig

MAX_WAIT_HOURS = 24

_ACK_COLUMNS = {
    "source_topic": "ack_topic",
    "msg_partition": "ack_partition",
    "msg_offset": "ack_offset",
}
_POSITION_SCHEMA = "source_topic STRING, msg_partition INT, msg_offset BIGINT"
_SEEN_SCHEMA = (
    f"{_POSITION_SCHEMA}, received_at TIMESTAMP_NTZ, message_id STRING, status STRING, is_ack BOOLEAN, "
    "day DATE, week DATE"
)
_PAIR_SCHEMA = (
    f"{_POSITION_SCHEMA}, ack_topic STRING, ack_partition INT, ack_offset BIGINT, "
    "message_id STRING, wait_seconds BIGINT, status STRING, week DATE"
)


def start_ack_matching(
    dispensations_df: DataFrame,
    acks_df: DataFrame,
    output_dir: str,
    run_config: RunConfig,
) -> StreamingQuery:
    """Start a query that appends each matched pair once both records are read, however late."""
    seen_table = SharedTable(f"{output_dir}/seen", _SEEN_SCHEMA, "week")
    pair_table = _get_pair_table(output_dir)

    def match_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with scratch_tables(batch_df.sparkSession) as materialize:
            batch_df = materialize(batch_df.distinct())
            # Collects only one value per calendar day in the batch.
            days = batch_df.select(F.collect_set("day")).first()[0]
            seen_df = _filter_within_one_day(
                seen_table.read(batch_df.sparkSession), days
            )
            new_df = materialize(
                batch_df.join(seen_df, ["is_ack", *POSITION_COLUMNS], "left_anti")
            )
            pairs_df = join_dispensations_to_acks(
                new_df, new_df.unionByName(seen_df)
            ).union(join_dispensations_to_acks(seen_df, new_df))
            # Write pairs first, so a batch replayed after a crash still treats its rows as new.
            pair_table.append(pairs_df, batch)
            seen_table.append(new_df, batch)

    tagged_dispensations_df = filter_expecting_ack(dispensations_df).withColumn(
        "is_ack", F.lit(False)
    )
    tagged_acks_df = acknowledgements(acks_df).withColumn("is_ack", F.lit(True))
    day = F.to_date("received_at")
    records_df = tagged_dispensations_df.unionByName(
        tagged_acks_df, allowMissingColumns=True
    ).withColumns({"day": day, "week": F.trunc(day, "week")})
    return run_config.start_batches(records_df, match_batch, "ack-matching")


def read_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the dispensation-acknowledgement pairs matched so far."""
    return _get_pair_table(output_dir).read(spark).drop("week")


def join_dispensations_to_acks(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join dispensations in ``left_df`` to acks in ``right_df`` received within ``MAX_WAIT_HOURS``.

    The join key includes the day, so an id is compared only with records that are close in time.
    """
    same_or_next_day = F.explode(F.array("day", F.date_add("day", 1)))
    dispensations_df = (
        left_df.where(~F.col("is_ack"))
        .drop("status")
        .withColumn("day", same_or_next_day)
    )
    column_mapping = {**_ACK_COLUMNS, "received_at": "answered_at"}
    acks_df = right_df.where("is_ack").drop("week").withColumnsRenamed(column_mapping)
    sent_at = F.col("received_at")
    answered_at = F.col("answered_at")
    return (
        dispensations_df.join(acks_df, ["message_id", "day"])
        .where(answered_at.between(sent_at, sent_at + hours_interval(MAX_WAIT_HOURS)))
        .select(
            *POSITION_COLUMNS,
            *_ACK_COLUMNS.values(),
            "message_id",
            seconds_between(sent_at, answered_at).alias("wait_seconds"),
            "status",
            "week",
        )
    )


def _get_pair_table(output_dir: str) -> SharedTable:
    return SharedTable(f"{output_dir}/pairs", _PAIR_SCHEMA, "week")


def _filter_within_one_day(records_df: DataFrame, days: list[date]) -> DataFrame:
    """Return records within one day of any given date. Both filters are pushed down to the scan."""
    candidate_days = {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}
    candidate_weeks = {day - timedelta(day.weekday()) for day in candidate_days}

    def build_in_predicate(column: str, dates: set[date]) -> str:
        return f"{column} IN ({', '.join(f'DATE {str(day)!r}' for day in dates) or 'NULL'})"

    return records_df.where(build_in_predicate("week", candidate_weeks)).where(
        build_in_predicate("day", candidate_days)
    )
