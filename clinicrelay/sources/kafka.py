"""Kafka source for feeds and Kafka sink for deliveries.

Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.functions.times import epoch_millis, utc_time
from clinicrelay.sources.shared_table import MicroBatch

TIME_HEADER = "source-timestamp"

# Client settings for authentication and for consumer and producer batching.
LOGIN_OPTIONS = {
    "kafka.security.protocol": "SASL_PLAINTEXT",
    "kafka.sasl.mechanism": "SCRAM-SHA-256",
}
CONSUMER_OPTIONS = {
    "kafka.fetch.min.bytes": "1024",
    "kafka.fetch.max.wait.ms": "500",
    "kafka.max.poll.records": "500",
    "kafka.session.timeout.ms": "30000",
}
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "10",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "lz4",
    "kafka.buffer.memory": "67108864",
    # Weaker settings can lose messages on leader failure and reorder them on retry.
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
}


def records_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. Invalid UTF-8 bytes become replacement characters."""
    return records.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        utc_time("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
        "headers",
    )


def record_columns(time_header: str | None = None) -> list[Column]:
    """Return a delivery's Kafka sink columns: topic, key, value and headers with non-null keys.

    Spark cannot set a record's timestamp. If given, ``time_header`` carries the source record's
    timestamp instead, as a decimal string of epoch milliseconds.
    """
    headers = F.filter("headers", lambda header: header["key"].isNotNull())
    if time_header:
        millis = epoch_millis("received_at").cast("string").cast("binary")
        timestamp_entry = F.struct(
            F.lit(time_header).alias("key"), millis.alias("value")
        )
        headers = F.concat(F.coalesce(headers, F.array()), F.array(timestamp_entry))
    return [
        F.col("topic"),
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        headers.alias("headers"),
    ]


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka broker used as a source and a sink.

    Each task reads one source partition and there is no shuffle before the sink, so message
    order is preserved per partition. Delivery is at least once.

    Consumer group IDs start with ``group_id_prefix``, which broker ACLs can match on.
    ``options`` override any connector option, such as ``kafka.security.protocol``.
    """

    bootstrap_servers: str
    jaas_config: str = field(repr=False)
    max_records_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    group_id_prefix: str = "clinicrelay"
    time_header: str | None = None

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the topics as one stream of envelopes, from the earliest offsets on first start."""
        read_options = {
            **CONSUMER_OPTIONS,
            "subscribe": ",".join(topics),
            "groupIdPrefix": self.group_id_prefix,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
        }
        reader = spark.readStream.format(self.connector).options(
            **self._all_options(read_options)
        )
        return records_to_envelopes(reader.load())

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Write each delivery to its destination topic. Retrying a batch produces duplicates."""
        writer = df.select(*record_columns(self.time_header)).write.format(
            self.connector
        )
        writer.options(**self._all_options(PRODUCER_OPTIONS)).save(mode="append")

    def _all_options(self, client_options: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.sasl.jaas.config": self.jaas_config,
            **LOGIN_OPTIONS,
            **client_options,
            **self.options,
        }
