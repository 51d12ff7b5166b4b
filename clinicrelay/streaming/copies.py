"""Streaming deduplication: deliver each message once, however often or late it is resent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicrelay.functions.text import digest
from clinicrelay.operators.decoding import with_column_computed_once
from clinicrelay.operators.routing import routed_messages, assign_destination
from clinicrelay.schemas import DELIVERY_COLUMNS
from clinicrelay.streaming.launch import RunConfig, Sink


def deduplicate_stream(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Keep the first row seen for each key. State stores only the keys and never expires.

    On a stream, ``dropDuplicates`` shuffles all rows with the same key to a single task. To limit
    skew, duplicates are first dropped within each Arrow batch, before the shuffle. Only the key
    column is sent to Python for this step.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        mask = np.zeros(len(codes), bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    keyed_df = with_column_computed_once(stream_df, key_column, F.col(key_column))
    return keyed_df.where(
        is_first_occurrence.asNondeterministic()(key_column)
    ).dropDuplicates([key_column])


def start_deduplicated_routing(
    feeds_df: DataFrame, sink: Sink, run_config: RunConfig
) -> StreamingQuery:
    """Start a query that delivers routable messages, deduplicated by exact payload."""
    deliveries_df = assign_destination(routed_messages(feeds_df), "topic").select(
        *DELIVERY_COLUMNS, digest("msg_value").alias("content")
    )
    deduplicated_df = deduplicate_stream(deliveries_df, "content").drop("content")
    return run_config.start_batches(deduplicated_df, sink.append, "first-sends")
