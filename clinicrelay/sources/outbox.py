"""Parquet outbox of Kafka records, for a producer to publish once a broker is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import sum_before, with_running_aggregates
from clinicrelay.schemas import POSITION_COLUMNS
from clinicrelay.sources.kafka import TIME_HEADER, record_columns

_SEND_ORDER_KEY = ("source_topic", "msg_partition", "topic")


def write_outbox(deliveries: DataFrame, output_dir: str) -> None:
    """Write deliveries to a new folder as Kafka records, each with its position and ``send_order``.

    ``send_order`` is a 1-based row number by offset within each source partition and topic, and
    the files are sorted by it. Numbering a skewed partition is distributed across multiple tasks.
    """
    records = deliveries.select(*POSITION_COLUMNS, *record_columns(TIME_HEADER))
    numbered = with_running_aggregates(
        records, _SEND_ORDER_KEY, ["msg_offset"], send_order=sum_before(F.lit(1))
    )
    ordered = numbered.withColumn("send_order", F.col("send_order") + 1)
    ordered.sortWithinPartitions(*_SEND_ORDER_KEY, "send_order").write.parquet(
        output_dir
    )


def format_records_as_text(outbox: DataFrame) -> DataFrame:
    """Cast record keys and values to strings, and format headers as ``key=HEX,key``."""
    headers = F.transform(
        "headers", lambda h: F.concat_ws("=", h["key"], F.hex(h["value"]))
    )
    return outbox.select(
        *POSITION_COLUMNS,
        "topic",
        "send_order",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.array_join(headers, ",").alias("header_list"),
    )
