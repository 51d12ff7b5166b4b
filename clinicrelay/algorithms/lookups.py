"""Skew-tolerant joins to computed lookup tables of unknown size, with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.columns import unique_column_name
from clinicrelay.storage import materialize_checkpoint

MAX_BROADCAST_BYTES = 32 << 20

# Bits per Spark bitmap, and the number of bitmaps in an 8 MB Bloom filter.
_BITMAP_BITS = 1 << 15
_NUM_BITMAPS = 2048


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a hot key to one task.

    The lookup is broadcast if its measured size is small enough. Otherwise both sides are shuffled
    and adaptive query execution splits the skewed partitions. This requires each side to come
    directly from a shuffle rather than an aggregation, which the checkpoint ensures for the lookup.
    """
    return df.join(
        with_join_hint(materialize_checkpoint(lookup), max_broadcast_bytes),
        list(keys),
        how,
    )


def with_join_hint(
    lookup: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on a checkpointed table's measured size."""
    size_bytes = (
        lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return lookup.hint("broadcast" if size_bytes <= max_broadcast_bytes else "merge")


def split_by_match(
    df: DataFrame, key: str, lookup_keys: DataFrame, bitmaps: int = _NUM_BITMAPS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (possible matches, definite non-matches) without shuffling it.

    ``lookup_keys`` has one column of the key's type. Its hashes are broadcast as a fixed-size Bloom
    filter, so the false positive rate grows with the number of keys.
    """
    bucket_col = unique_column_name(df, "number")
    bitmap_col = unique_column_name(df, "bitmap")

    def hash_to_position(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        return F.pmod(F.shiftright(hashed, 32), F.lit(bitmaps)), F.pmod(
            hashed, F.lit(_BITMAP_BITS)
        )

    bucket, bit = hash_to_position("key")
    bloom_filter = (
        lookup_keys.toDF("key")
        .groupBy(bucket)
        .agg(F.bitmap_construct_agg(bit))
        .toDF(bucket_col, bitmap_col)
    )
    bucket, bit = hash_to_position(key)
    byte = F.conv(F.hex(F.substring(bitmap_col, F.floor(bit / 8) + 1, 1)), 16, 10).cast(
        "int"
    )
    may_match = F.getbit(byte, bit % 8).eqNullSafe(1)
    joined = df.join(F.broadcast(bloom_filter), bucket == F.col(bucket_col), "left")
    return tuple(
        joined.where(cond).drop(bucket_col, bitmap_col)
        for cond in (may_match, ~may_match)
    )
