"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each item-sized window of a document gets a 64-bit SimHash of its word shingles. Benchmark item
fingerprints are split into four 16-bit blocks and indexed by block. Fingerprints within Hamming
radius ``r`` differ by at most ``r // 4`` bits in some block, so the index finds all of them
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
Candidates are then verified by an exact comparison of weighted shingles.

Documents are only scanned. The benchmark is broadcast in size-bounded chunks, one scan per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm.arrays import (
    Ragged,
    search_sorted,
    from_binary,
    lengths_to_offsets,
    positions_within_rows,
    slice_by_bytes,
    row_value_counts,
)
from clinicrelay.llm.counts import CountLookup, join_counts, measure_corpus
from clinicrelay.llm.frames import row_key, sanitize_text
from clinicrelay.llm.words import inverse_document_frequency, shingles, split_words
from clinicrelay.storage import scratch_tables, materialize_parquet

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOWS_PER_BATCH = 1 << 13
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search settings for benchmark leak detection.

    A window's similarity is the fraction of the item's total shingle weight that it contains.
    Shingles are weighted by inverse document frequency in the benchmark, which downweights wording
    shared by many items. Items shorter than ``min_words`` words match by chance and are ignored.

    Items of similar length share a window size: lengths are rounded down to ``size_bits``
    significant bits (by less than 20% at 3 bits), and each item is indexed by its first and last
    window of that size. A copy that differs only in case, whitespace or punctuation has distance 0
    and is always found. ``portion_bytes`` bounds the broadcast size and does not affect the result.
    """

    threshold: float = 0.8
    radius: int = 11
    shingle_words: int = 2
    min_words: int = 5
    size_bits: int = 3
    portion_bytes: int = 2 << 20


class HammingIndex:
    """Index for finding all 64-bit fingerprints within a Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            neighbors = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(neighbors, minlength=_BLOCK_VALUES)
            entries = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, lengths_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (query index, fingerprint index) matches. Pairs may repeat."""
        pairs = []
        for block, (occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            buckets = block[hits].astype(np.intp)
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            query_idx = np.repeat(hits, sizes)
            entry_idx = entries[np.repeat(starts, sizes) + positions_within_rows(sizes)]
            in_radius = (
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            pairs.append([query_idx[in_radius], entry_idx[in_radius]])
        return np.concatenate(pairs, axis=1)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given a ``benchmark`` of (item_id, text) rows.

    ``leaks`` has one (item_id, first_word, similarity) entry per matched item, sorted by item. Each
    entry describes the most similar window, with ties going to the earliest. Word positions are
    zero-based. Every input row yields one output row, evaluated on its own text regardless of its
    id. Null texts never match, and an empty benchmark flags nothing.
    """
    key_col = unique_column_name(docs, "key")
    leaks_col = unique_column_name(docs, "found")
    sorted_leaks = F.sort_array(
        F.collect_set(F.struct("item_id", "first_word", "similarity"))
    )
    leaks = _find_leaks(docs, benchmark, config, id_col, text_col)
    leaks_by_key = leaks.groupBy("key").agg(sorted_leaks).toDF(key_col, leaks_col)
    new_columns = {
        "contaminated": F.col(leaks_col).isNotNull(),
        "leaks": F.coalesce(leaks_col, F.array()),
    }
    joined = docs.join(
        leaks_by_key, row_key(id_col, text_col) == F.col(key_col), "left"
    )
    return joined.withColumns(new_columns).drop(key_col, leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving the input schema."""
    key_col = unique_column_name(docs, "key")
    leak_keys = _find_leaks(docs, benchmark, config, id_col, text_col).select(
        F.col("key").alias(key_col)
    )
    return docs.join(
        leak_keys, row_key(id_col, text_col) == F.col(key_col), "left_anti"
    )


def window_simhashes(hashes: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash (bitwise majority) of every window of hashes."""
    # Cumulative counts may overflow, but their differences stay correct if a window's count fits.
    count_dtype = np.min_scalar_type(max(sizes))
    bit_counts = np.zeros((len(hashes) + 1, 64), count_dtype)
    bit_counts[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    np.cumsum(bit_counts, axis=0, out=bit_counts)
    for size in sizes:
        yield np.packbits(bit_counts[size:] - bit_counts[:-size] > size // 2).view(
            np.uint64
        )


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return (key, item_id, first_word, similarity) for each matching document-item pair."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        items = materialize(_weight_benchmark_items(benchmark, config))
        total_bytes = (
            items.select(F.sum(F.length("shingles") + F.length("weights"))).first()[0]
            or 1
        )
        num_chunks = math.ceil(total_bytes / config.portion_bytes)
        chunk_id = F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_chunks))
        chunk_leaks = [
            _scan_for_items(texts, items.where(chunk_id == i), config)
            for i in range(num_chunks)
        ]
    return reduce(DataFrame.union, chunk_leaks)


def _weight_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each benchmark item's shingles in text order, along with their IDF weights."""
    corpus = measure_corpus(
        benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    )
    num_items = corpus.documents

    def extract_distinct_shingles(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        yield row_value_counts(shingles(split_words(texts), config.shingle_words))[
            0
        ].values

    def compute_weights(batch: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        words = split_words(batch["text"])
        hashes = shingles(words, config.shingle_words)
        weights = hashes.holding(
            inverse_document_frequency(lookup_counts(0, hashes.values), num_items)
        )
        columns = [batch["item_id"], hashes.to_binary(), weights.to_binary()]
        weighted = pa.table(columns, ["item_id", "shingles", "weights"])
        return weighted.filter(
            words.lengths() >= max(config.min_words, config.shingle_words)
        )

    schema = f"item_id {corpus.rows.dtypes[0][1]}, shingles BINARY, weights BINARY"
    return join_counts(corpus, extract_distinct_shingles, compute_weights, schema)


def _scan_for_items(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Broadcast one chunk of items, scan all texts for them, and materialize the matches."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(broadcast_items.value, config)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                doc_shingles = shingles(
                    split_words(batch["text"][rows]), config.shingle_words
                )
                if leaks := list(matcher.leaks(doc_shingles)):
                    row_idx, item_idx, first_word, similarity = map(
                        pa.array, zip(*leaks)
                    )
                    columns = {
                        "key": batch["key"][rows].take(row_idx),
                        "item_id": broadcast_items.value["item_id"].take(item_idx),
                        "first_word": first_word,
                        "similarity": similarity,
                    }
                    yield from pa.table(columns).to_batches()

    key_schema = f"key {texts.dtypes[0][1]}, item_id {items.dtypes[0][1]}"
    try:
        return materialize_parquet(
            texts.mapInArrow(
                scan_partition, f"{key_schema}, first_word BIGINT, similarity DOUBLE"
            )
        )
    finally:
        broadcast_items.destroy()


class _BenchmarkMatcher:
    """Matches documents against one benchmark chunk, using a Hamming index per window size."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._shingles = from_binary(items["shingles"], np.uint64)
        self._weights = from_binary(items["weights"], np.float64)
        self._threshold = config.threshold
        entries_by_size = {}
        for item_idx, hashes in enumerate(self._shingles):
            dropped_bits = max(len(hashes).bit_length() - config.size_bits, 0)
            size = len(hashes) >> dropped_bits << dropped_bits
            (fingerprints,) = window_simhashes(hashes, [size])
            for offset in {0, len(hashes) - size}:
                entries_by_size.setdefault(size, []).append(
                    (fingerprints[offset], item_idx, offset)
                )
        self._indexes = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_idx, offset = map(np.array, zip(*entries))
            self._indexes[size] = (
                HammingIndex(fingerprints, config.radius),
                item_idx,
                offset,
            )

    def leaks(self, doc_shingles: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row index, item index, first word, similarity) for each item found in a row."""
        for (row, item_idx), starts in self._candidates(doc_shingles).items():
            width = min(len(self._shingles[item_idx]), len(doc_shingles[row]))
            starts = np.unique(np.clip(list(starts), 0, len(doc_shingles[row]) - width))
            windows = np.lib.stride_tricks.sliding_window_view(doc_shingles[row], width)
            batches = np.array_split(
                starts, math.ceil(len(starts) * width / _CELLS_PER_BATCH)
            )
            similarity = np.concatenate(
                [self._similarity(item_idx, windows[batch]) for batch in batches]
            )
            if similarity.max() >= self._threshold:
                yield row, item_idx, int(starts[similarity.argmax()]), float(
                    similarity.max()
                )

    def _candidates(self, doc_shingles: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map (row, item) to the item start positions implied by windows within the radius."""
        candidates, sizes = {}, list(self._indexes)
        for batch_start in range(
            0, len(doc_shingles.values) if sizes else 0, _WINDOWS_PER_BATCH
        ):
            hashes = doc_shingles.values[
                batch_start : batch_start + _WINDOWS_PER_BATCH + max(sizes) - 1
            ]
            for size, fingerprints in zip(sizes, window_simhashes(hashes, sizes)):
                index, item_indices, item_offsets = self._indexes[size]
                window_idx, entry_idx = index.search(fingerprints[:_WINDOWS_PER_BATCH])
                rows = (
                    np.searchsorted(
                        doc_shingles.offsets, batch_start + window_idx, "right"
                    )
                    - 1
                )
                starts = (
                    batch_start
                    + window_idx
                    - doc_shingles.offsets[rows]
                    - item_offsets[entry_idx]
                )
                within_doc = (
                    batch_start + window_idx + size <= doc_shingles.offsets[rows + 1]
                )
                hits = np.column_stack([rows, item_indices[entry_idx], starts])[
                    within_doc
                ]
                for row, item_idx, start in hits.tolist():
                    candidates.setdefault((row, item_idx), set()).add(start)
        return candidates

    def _similarity(self, item_idx: int, windows: np.ndarray) -> np.ndarray:
        hashes, first_idx, item_counts = np.unique(
            self._shingles[item_idx], return_index=True, return_counts=True
        )
        weights = self._weights[item_idx][first_idx]
        in_item, positions = search_sorted(hashes, windows)
        window_counts = np.zeros((len(windows), len(hashes)), np.int64)
        np.add.at(window_counts, (np.nonzero(in_item)[0], positions[in_item]), 1)
        return (np.minimum(window_counts, item_counts) * weights).sum(axis=1) / (
            item_counts * weights
        ).sum()
