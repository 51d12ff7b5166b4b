"""Group each site's dispensations into upload sessions, which show its outages and bursts.

Spark's session windows either drop late rows or rewrite every session in every batch. This job
uses the output table as its state instead: each batch is merged with nearby existing sessions, so
a late row can still extend a session or merge two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicrelay.functions.times import time_bucket_start
from clinicrelay.operators.eligibility import arrival_clock, classify
from clinicrelay.sources.keyed_table import KeyedTable
from clinicrelay.storage import materialize_checkpoint
from clinicrelay.streaming.launch import RunConfig

MAX_GAP_MINUTES = 30

_SESSION_KEY = ("site", "session_start")
_COUNT_COLUMNS = ("messages", "forwarded", "stale")


def start_upload_sessions(
    dispensations_df: DataFrame, table_dir: str, run_config: RunConfig
) -> StreamingQuery:
    """Start a query that maintains the session table. The table is tied to the query's checkpoint."""
    writer = dispensations_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_session_batch(batch_df, batch_id, table_dir)
    )
    return run_config.start(dispensations_df.sparkSession, writer, "upload-sessions")


def read_upload_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current upload sessions, including those that may still be extended."""
    return (
        KeyedTable(spark, table_dir, _SESSION_KEY)
        .read()
        .where("is_session")
        .drop("is_session")
    )


def upsert_session_batch(
    dispensations_df: DataFrame, batch_id: int, table_dir: str
) -> None:
    """Merge a batch into the session table, unless it has already been committed."""
    spark = dispensations_df.sparkSession
    table = KeyedTable(spark, table_dir, _SESSION_KEY)
    last_batch_id = table.version()
    if batch_id <= last_batch_id:
        return
    spans_df = _build_partial_sessions(dispensations_df).withColumn(
        "was_stored", F.lit(False)
    )
    if last_batch_id >= 0:
        spans_df = materialize_checkpoint(spans_df)
        mergeable_df = _find_mergeable_sessions(
            read_upload_sessions(spark, table_dir), spans_df
        )
        spans_df = spans_df.unionByName(
            mergeable_df.withColumn("was_stored", F.lit(True))
        )
    table.upsert(_merge_spans(spans_df), version=batch_id)


def _build_partial_sessions(dispensations_df: DataFrame) -> DataFrame:
    """Pre-aggregate messages into one span per site and ``MAX_GAP_MINUTES`` time bucket.

    A site's rows in one bucket always belong to the same session. This reduces each site to a few
    rows per hour, regardless of message volume.
    """
    return (
        classify(dispensations_df.where(F.isnotnull("msg_key")), arrival_clock())
        .groupBy(
            F.col("msg_key").alias("site"),
            time_bucket_start("received_at", MAX_GAP_MINUTES).alias("slot"),
        )
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("messages"),
            F.count_if(F.isnull("reason")).alias("forwarded"),
            F.count_if(F.col("reason") == "stale").alias("stale"),
        )
        .drop("slot")
    )


def _find_mergeable_sessions(sessions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    max_gap = F.make_dt_interval(mins=F.lit(MAX_GAP_MINUTES))
    bounds_df = spans_df.groupBy("site").agg(
        (F.min("session_start") - max_gap).alias("earliest"),
        (F.max("session_end") + max_gap).alias("latest"),
    )
    return (
        sessions_df.join(bounds_df, "site")
        .where("session_end >= earliest AND session_start <= latest")
        .select(*sessions_df.columns)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans into sessions, soft-deleting superseded stored sessions via ``is_session``."""
    max_gap = F.make_dt_interval(mins=F.lit(MAX_GAP_MINUTES))
    site_window = Window.partitionBy("site").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("site", "session_number")
    return (
        spans_df.groupBy(*_SESSION_KEY)
        .agg(
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("was_stored").alias("was_stored"),
        )
        .withColumn(
            "is_session",
            prev_max_end.isNull() | (F.col("session_start") > prev_max_end + max_gap),
        )
        .withColumn("session_number", F.count_if("is_session").over(site_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                **{name: F.sum(name).over(session_window) for name in _COUNT_COLUMNS},
            }
        )
        .where("is_session OR was_stored")
        .drop("session_number", "was_stored")
    )
