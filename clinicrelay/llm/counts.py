"""Count n-grams across a corpus and join the counts back to the source documents.

This is a group-by and an equi-join on the n-gram hash. One Spark row per n-gram would make the
shuffles many times larger than the corpus, so each row holds a packed run of n-grams instead:

1. Documents are hash-partitioned into evenly sized *blocks*. Each block explodes its texts into
   n-grams and pre-aggregates them. Even the most frequent n-gram is emitted only once per block,
   which avoids hot keys.
2. The n-grams are hash-partitioned into *shards*. Each shard aggregates its partition of the count
   table and joins it to the n-grams of each block.
3. The joined counts are shuffled back to their blocks, preserving the original n-gram order.

The number of blocks and shards scales with the corpus, so their size stays bounded. Every step is
a pure function of its group, independent of row order, and is safe to retry after a failure.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clinicrelay.llm.arrays import Ragged, from_binary, combine_chunks

# A task needs about 25 times this much memory. Larger blocks pack more n-grams into each row.
BLOCK_BYTES = 6 << 20

# A shard covers a hash range, and the join key is the top 40 bits of a hash's offset in that range.
# With about a million n-grams per shard, the collision rate is one in a million at any corpus size.
_KEY_BITS = 40
# Counts are stored in one byte. This sentinel means the actual count is in ``large_counts``.
_OVERFLOW_COUNT = 255

_COUNTS_SCHEMA = (
    "block INT, table INT, shard INT, counts BINARY, large_counts ARRAY<BIGINT>"
)
# The high bytes of the sorted keys are stored in a separate column, where they compress well.
_RUNS_SCHEMA = f"{_COUNTS_SCHEMA}, key_tops BINARY, key_rests BINARY"

ExplodeFn = Callable[[pa.ChunkedArray], Iterable[np.ndarray]]
CountLookup = Callable[[int, np.ndarray], np.ndarray]


class Corpus(NamedTuple):
    """A DataFrame with a non-null ``text`` column, plus its row count and total text bytes."""

    rows: DataFrame
    documents: int
    text_bytes: int


def measure_corpus(df: DataFrame) -> Corpus:
    """Compute the row count and the total size of the ``text`` column in bytes."""
    num_docs, text_bytes = df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return Corpus(df, num_docs, text_bytes or 0)


def join_counts(
    corpus: Corpus,
    explode: ExplodeFn,
    process_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    reference_corpus: Corpus | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``process_block(block, lookup_counts)`` to each block and return the resulting rows.

    ``explode(texts)`` yields one array of 64-bit hashes per count table. Given a table index and
    those same hashes, ``lookup_counts`` returns how often ``explode`` yields each hash across all
    of ``reference_corpus``, which defaults to ``corpus``.
    """
    num_shards = sum(
        _block_count(source, block_bytes)
        for source in (corpus, reference_corpus)
        if source
    )

    def partition_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        tables = enumerate(explode(block["text"]))
        return pa.concat_tables(
            _partition_hashes(block_id, *table, num_shards) for table in tables
        )

    blocks = _group_into_blocks(corpus, block_bytes)
    query_runs = blocks.applyInArrow(partition_block, _RUNS_SCHEMA)
    runs = query_runs.withColumns(
        {"asks": F.lit(True), "adds": F.lit(reference_corpus is None)}
    )
    if reference_corpus:
        reference_runs = _group_into_blocks(reference_corpus, block_bytes).applyInArrow(
            partition_block, _RUNS_SCHEMA
        )
        runs = runs.unionByName(
            reference_runs.withColumns({"asks": F.lit(False), "adds": F.lit(True)})
        )
    joined = runs.groupBy("table", "shard").applyInArrow(
        _count_and_join, _COUNTS_SCHEMA
    )

    def process_cogroup(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        def lookup_counts(table_id: int, hashes: np.ndarray) -> np.ndarray:
            counts = _unpack_counts(
                block_counts.filter(pc.equal(block_counts["table"], table_id)).sort_by(
                    "shard"
                )
            )
            return counts[np.unique(hashes, return_inverse=True)[1]]

        return process_block(block, lookup_counts)

    return blocks.cogroup(joined.groupBy("block")).applyInArrow(process_cogroup, schema)


def _block_count(corpus: Corpus, block_bytes: int) -> int:
    shuffle_partitions = int(
        corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_overhead = 32 * corpus.documents
    return max(
        shuffle_partitions, math.ceil((corpus.text_bytes + row_overhead) / block_bytes)
    )


def _group_into_blocks(corpus: Corpus, block_bytes: int) -> GroupedData:
    block_id = F.pmod(
        F.xxhash64(*corpus.rows.columns), F.lit(_block_count(corpus, block_bytes))
    )
    return corpus.rows.withColumn("block", block_id.cast("int")).groupBy("block")


def _partition_hashes(
    block_id: int, table_id: int, hashes: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack a block's distinct hashes, in ascending order, and their counts into one row per shard."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    shard_width = 2**63 // num_shards + 1
    shard_ids, offsets = np.divmod((unique_hashes >> 1).view(np.int64), shard_width)
    keys = offsets >> max(shard_width.bit_length() - _KEY_BITS, 0)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    runs = Ragged(counts, np.append(starts, len(unique_hashes)))
    return pa.table(
        {
            "block": np.full(len(runs), block_id, np.int32),
            "table": np.full(len(runs), table_id, np.int32),
            "shard": shard_ids[starts].astype(np.int32),
            **_pack_counts(runs),
            "key_tops": runs.holding((keys >> 32).astype(np.uint8)).to_binary(),
            "key_rests": runs.holding(keys.astype(np.uint32)).to_binary(),
        }
    )


def _count_and_join(shard: pa.Table) -> pa.Table:
    runs = from_binary(shard["key_tops"])
    keys = (
        runs.values.astype(np.int64) << 32
        | from_binary(shard["key_rests"], np.uint32).values
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    partial_counts = _unpack_counts(shard) * np.repeat(
        shard["adds"].to_numpy(), runs.lengths()
    )
    count_table = np.bincount(key_indices, partial_counts).astype(np.int64)
    id_columns = {name: shard[name] for name in ("block", "table", "shard")}
    return pa.table(
        {**id_columns, **_pack_counts(runs.holding(count_table[key_indices]))}
    ).filter(shard["asks"])


def _pack_counts(counts: Ragged) -> dict[str, pa.Array]:
    capped_counts = counts.holding(
        np.minimum(counts.values, _OVERFLOW_COUNT).astype(np.uint8)
    )
    large_counts = counts.where(counts.values >= _OVERFLOW_COUNT)
    return {
        "counts": capped_counts.to_binary(),
        "large_counts": large_counts.to_lists(),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = from_binary(packed["counts"]).values.astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = (
        combine_chunks(packed["large_counts"]).flatten().to_numpy()
    )
    return counts
