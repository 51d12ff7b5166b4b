"""Deduplicate passages across documents using content-defined chunking.

A gear rolling hash is computed over the bytes of each text. A chunk boundary is placed at each word
start where the hash is a local minimum among neighbouring word starts (as in Bjorner, Blass and
Gurevich, "Content-dependent chunking for differential compression", 2010). Boundaries therefore
depend only on nearby text: a passage is chunked the same way wherever it appears, and an insertion
changes only the surrounding chunks. Ties also create boundaries; otherwise a single repeated word
would produce one unbounded chunk.

Chunks are deduplicated by digest. They are only a few words long so that they align closely with
passage boundaries, but such short sequences match by chance in a large corpus. Each chunk's digest
is therefore chained with the following ones into a "run" long enough to rule out chance matches.

A passage's first and last words share a chunk with the surrounding text, so digests miss them. Each
range of repeated chunks is extended as far as the adjacent text (its "margin") matches that of the
first occurrence.

Most runs are unique and most texts are unchanged. Unique runs are filtered out using packed counts
before they become Spark rows, and unchanged texts bypass the joins without a shuffle or sort.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import split_by_match
from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm.arrays import (
    Ragged,
    search_sorted,
    from_binary,
    hash_spans,
    lengths_to_offsets,
    random_bits,
    slice_by_bytes,
)
from clinicrelay.llm.counts import CountLookup, join_counts, measure_corpus
from clinicrelay.llm.frames import make_text_udf, sanitize_text
from clinicrelay.llm.words import (
    SPACE,
    UNSPACED,
    classify_characters,
    mark_character_starts,
)
from clinicrelay.storage import Materializer, scratch_tables, materialize_parquet

# The 16-bit hash shifts by one bit per byte, which gives it a 16-byte window.
GEAR = random_bits(256, seed=0).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16
# Bytes compared directly on each side of a run: several times what chunk matching misses.
_MARGIN_BYTES = 256

_MARGINS_SCHEMA = "array<struct<digest: bigint, side: int, margin: binary>>"
_MARGIN_TYPE = pa.struct(
    [("digest", pa.int64()), ("side", pa.int32()), ("margin", pa.binary())]
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_EDIT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


@dataclass(frozen=True)
class Chunks:
    """A chunked batch of texts: digests per text, plus each chunk's byte range and word count."""

    digests: Ragged
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def chained(self, min_words: int) -> "Chunks":
        """Return the shortest run of at least ``min_words`` words starting at each chunk.

        Runs that would extend past the end of their text are omitted.
        """
        word_offsets = lengths_to_offsets(self.words)
        end_idx = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
        in_bounds = end_idx <= np.repeat(
            self.digests.offsets[1:], self.digests.lengths()
        )
        start_idx = np.flatnonzero(in_bounds)
        end_idx = end_idx[in_bounds]
        digests = hash_spans(
            self.digests.values.view(np.uint8), 8 * start_idx, 8 * end_idx
        )
        return Chunks(
            self.digests.where(in_bounds).holding(digests.view(np.int64)),
            self.starts[start_idx],
            self.ends[end_idx - 1],
            word_offsets[end_idx] - word_offsets[start_idx],
        )


Chunker = Callable[[Ragged], Chunks]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 25,
    horizon: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages from the texts, and add ``removed_spans`` and ``removed_chars``.

    A run of chunks with at least ``min_words`` words is removed if a document with a smaller id
    contains the same run, along with any adjacent whole words that also match the first such
    document. The first occurrence and common short phrases are therefore preserved. Chunks average
    ``2 * horizon + 1`` words, and the defaults detect passages of about 40 words or more.
    Spans are zero-based, end-exclusive code point offsets into the original text.

    Returns one row per input row. Texts without repeats, including nulls, are unchanged. Rows with
    the same id are not deduplicated against each other. Rows with a null id are excluded from
    matching and passed through unchanged.
    """

    def build_runs(text: Ragged) -> Chunks:
        return split_chunks(text, horizon).chained(max(min_words, 1))

    names = ("owner", "repeated", "margins", "edit")
    match_id_col, repeated_col, margins_col, edit_col = (
        unique_column_name(docs, name) for name in names
    )
    repeated_runs = _find_repeated_runs(docs, build_runs, id_col, text_col).toDF(
        match_id_col, repeated_col, margins_col
    )
    candidate_docs, unchanged_docs = split_by_match(
        docs, id_col, repeated_runs.select(match_id_col)
    )
    # Repeats compress so well that Spark could underestimate the table's size and broadcast it.
    repeated_runs = repeated_runs.hint("merge")
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, build_runs),
        f"struct<text: string, spans: {_SPANS_SCHEMA}>",
    )
    matched_text = F.when(F.col(repeated_col).isNotNull(), F.col(text_col))
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    unchanged_docs = unchanged_docs.withColumns(
        {"removed_spans": empty_spans, "removed_chars": F.lit(0).cast("bigint")}
    )
    spans = F.coalesce(F.col(edit_col)["spans"], empty_spans)
    removed_chars = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        candidate_docs.join(repeated_runs, F.col(id_col) == F.col(match_id_col), "left")
        .withColumn(
            edit_col,
            remove_spans_udf(matched_text, F.col(repeated_col), F.col(margins_col)),
        )
        .withColumns(
            {
                text_col: F.coalesce(F.col(edit_col)["text"], text_col),
                "removed_spans": spans,
                "removed_chars": removed_chars,
            }
        )
        .drop(match_id_col, repeated_col, margins_col, edit_col)
        .union(unchanged_docs)
    )


def split_chunks(text: Ragged, horizon: int) -> Chunks:
    """Split UTF-8 texts into chunks that cover every byte. Words are delimited by whitespace."""
    word_starts = np.flatnonzero(_mark_word_boundaries(text)[0])
    text_starts = np.repeat(
        text.offsets[:-1], np.diff(np.searchsorted(word_starts, text.offsets))
    )
    hashes = _gear_hashes(text.values, text_starts, word_starts)

    is_local_min = np.ones(len(word_starts), bool)
    for step in range(1, horizon + 1):
        different_text = text_starts[step:] != text_starts[:-step]
        is_local_min[step:] &= different_text | (hashes[step:] <= hashes[:-step])
        is_local_min[:-step] &= different_text | (hashes[:-step] <= hashes[step:])
    split_idx = np.flatnonzero(is_local_min | (word_starts == text_starts))
    bounds = np.append(word_starts[split_idx], len(text.values))
    starts, ends = bounds[:-1], bounds[1:]
    digests = hash_spans(text.values, starts, ends).view(np.int64)
    digests_by_text = Ragged(digests, np.searchsorted(starts, text.offsets))
    return Chunks(
        digests_by_text, starts, ends, np.diff(split_idx, append=len(word_starts))
    )


def _mark_word_boundaries(text: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte masks: word or text starts, and those plus whitespace starts."""
    char_classes = classify_characters(text.values)
    is_transition = np.diff(char_classes == SPACE, prepend=True)
    is_start = is_transition & (char_classes != SPACE) | (
        char_classes == UNSPACED
    ) & mark_character_starts(text.values)
    is_start[text.offsets[:-1][text.lengths() > 0]] = True
    return is_start, is_start | is_transition


def _gear_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` over each [start, end) byte range."""
    rolling = np.zeros(len(data) + 1, np.uint16)
    rolling[1:] = GEAR.take(data)
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] << width
    window_lengths = np.minimum(ends - starts, _GEAR_WINDOW_BYTES)
    return rolling[ends] - (rolling[starts] << window_lengths).astype(np.uint16)


def _find_repeated_runs(
    docs: DataFrame, runs_of: Chunker, id_col: str, text_col: str
) -> DataFrame:
    """For each id, return the sorted digests and the margins of runs shared with a smaller id."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                runs = runs_of(from_binary(batch["text"][rows]))
                yield pa.record_batch(
                    {"id": batch["id"][rows], "text": runs.digests.to_binary()}
                )

    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, text BINARY"
    with scratch_tables(docs.sparkSession) as materialize:
        packed_digests = materialize(
            texts.where(F.col("id").isNotNull()).mapInArrow(hash_runs, schema)
        )
        candidates = materialize(_find_candidate_runs(packed_digests))
        doc_digests = candidates.select(
            "id", F.explode(F.array_distinct("digests")).alias("digest")
        )
        id_ranges = doc_digests.groupBy("digest").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        # Materialize so both join sides come from plain shuffles and Spark can split skewed keys.
        shared_runs = materialize(
            id_ranges.where(F.col("first") < F.col("last")).drop("last")
        )
        duplicates = doc_digests.join(shared_runs, "digest").where(
            F.col("id") > F.col("first")
        )
        repeated_runs = materialize(
            duplicates.groupBy("id").agg(
                F.sort_array(F.collect_set("digest")).alias("found")
            )
        )

        boundary_digests = F.arrow_udf(_boundary_run_digests, "array<bigint>")(
            "digests", "found"
        )
        boundaries = candidates.join(repeated_runs, "id").select(
            "id", F.posexplode(boundary_digests).alias("side", "digest")
        )
        boundaries = materialize(boundaries.withColumn("side", F.col("side") % 2))
        return materialize_parquet(
            repeated_runs.join(
                _first_occurrence_margins(
                    boundaries, shared_runs, texts, runs_of, materialize
                ),
                "id",
            )
        )


def _find_candidate_runs(packed_digests: DataFrame) -> DataFrame:
    """Filter each text's packed digests to those that may occur more than once, preserving order.

    The digest following each repeated range is also kept, so that separate ranges do not merge.
    """

    def extract_keys(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        yield from_binary(column, np.uint64).values

    def filter_repeated(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        runs = from_binary(block["text"], np.int64)
        is_repeated = lookup_counts(0, runs.values.view(np.uint64)) > 1
        follows_repeat = np.append(False, is_repeated)
        follows_repeat[runs.offsets] = False
        candidates = runs.where(is_repeated | follows_repeat[:-1])
        return pa.table({"id": block["id"], "digests": candidates.to_lists()}).filter(
            candidates.lengths() > 0
        )

    schema = f"id {packed_digests.dtypes[0][1]}, digests ARRAY<BIGINT>"
    return join_counts(
        measure_corpus(packed_digests), extract_keys, filter_repeated, schema
    )


def _boundary_run_digests(digests: pa.Array, repeated: pa.Array) -> pa.Array:
    """For each text, return the first and last run digests of each repeated range, interleaved."""
    boundary_digests = []
    for row_digests, row_repeated in zip(digests, repeated):
        runs = row_digests.values.to_numpy()
        boundary_digests.append(runs[_find_repeated_ranges(runs, row_repeated)].ravel())
    return pa.array(boundary_digests, pa.list_(pa.int64()))


def _first_occurrence_margins(
    boundaries: DataFrame,
    shared_runs: DataFrame,
    texts: DataFrame,
    runs_of: Chunker,
    materialize: Materializer,
) -> DataFrame:
    """Look up the first occurrence's margin for each (id, digest, side) row, and group by id.

    Each margin is read only once, regardless of how many documents need it.
    """
    key_cols = ["digest", "side"]
    requests = boundaries.select(key_cols).distinct().join(shared_runs, "digest")
    requests_by_doc = materialize(
        requests.groupBy("first")
        .agg(F.collect_list(F.struct(key_cols)))
        .toDF("id", "wanted")
    )
    source_texts = split_by_match(texts, "id", requests_by_doc.select("id"))[0]
    read_margins_udf = make_text_udf(partial(_read_margins, runs_of), _MARGINS_SCHEMA)
    margins = source_texts.join(requests_by_doc, "id").select(
        F.inline(read_margins_udf("text", "wanted"))
    )
    margins = materialize(
        margins.groupBy(key_cols).agg(F.max("margin").alias("margin"))
    )
    margin_set = F.collect_set(F.struct(*key_cols, "margin")).alias("margins")
    return boundaries.join(margins, key_cols).groupBy("id").agg(margin_set)


def _read_margins(runs_of: Chunker, texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """For each text, return (digest, side, margin) for the requested runs that it contains."""
    text = from_binary(texts)
    runs = runs_of(text)
    bounds = np.column_stack([runs.starts, runs.ends])
    margins = [[] for _ in range(len(texts))]
    for row, requests in enumerate(wanted.to_pylist()):
        indexed_digests = list(
            enumerate(runs.digests[row].tolist(), runs.digests.offsets[row])
        )
        # For a run repeated in one text, the last has the most left context, the first most right.
        index_by_side = [
            {digest: i for i, digest in order}
            for order in (indexed_digests, indexed_digests[::-1])
        ]
        for digest, side in map(dict.values, requests):
            if (run_idx := index_by_side[side].get(digest)) is not None:
                margins[row].append(
                    (
                        digest,
                        side,
                        _extract_margin(text, row, bounds[run_idx, side], side),
                    )
                )
    return pa.array(margins, pa.list_(_MARGIN_TYPE))


def _remove_spans(
    runs_of: Chunker, texts: pa.Array, repeated: pa.Array, margins: pa.Array
) -> pa.Array:
    """Return each row's remaining text and removed spans, or null if nothing is removed."""
    text = from_binary(texts)
    runs = runs_of(text)
    word_starts, word_bounds = (
        np.flatnonzero(np.append(mask, True)) for mask in _mark_word_boundaries(text)
    )
    edits = [None] * len(texts)
    for row in np.flatnonzero(runs.digests.lengths()):
        margin_lookup = {
            (entry["digest"], entry["side"]): entry["margin"]
            for entry in margins[row].as_py()
        }
        is_removed = np.zeros(len(text[row]), bool)
        ranges = _find_repeated_ranges(runs.digests[row], repeated[row])
        for first, last in runs.digests.offsets[row] + ranges:
            start, end = runs.starts[first], runs.ends[last]
            start -= _common_prefix_length(
                _extract_margin(text, row, start, 0),
                margin_lookup[runs.digests.values[first], 0],
            )
            end += _common_prefix_length(
                _extract_margin(text, row, end, 1),
                margin_lookup[runs.digests.values[last], 1],
            )
            start = word_starts[word_starts.searchsorted(start)]
            end = word_bounds[word_bounds.searchsorted(end, "right") - 1]
            is_removed[start - text.offsets[row] : end - text.offsets[row]] = True
        if len(ranges):
            segments = [
                part.tobytes().decode()
                for part in np.split(text[row], _range_boundaries(is_removed))
            ]
            spans = np.cumsum([len(segment) for segment in segments[:-1]]).reshape(
                -1, 2
            )
            edits[row] = ("".join(segments[::2]), list(map(tuple, spans.tolist())))
    return pa.array(edits, _EDIT_TYPE)


def _find_repeated_ranges(digests: np.ndarray, repeated: pa.ListScalar) -> np.ndarray:
    """Return the inclusive (first, last) indices of each contiguous range of repeated runs."""
    return _range_boundaries(
        search_sorted(repeated.values.to_numpy(), digests)[0]
    ).reshape(-1, 2) - (0, 1)


def _range_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each contiguous range of True values, interleaved."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def _extract_margin(text: Ragged, row: int, offset: int, side: int) -> bytes:
    """Return a row's margin before ``offset`` (side 0) or from it (side 1), nearest byte first."""
    data = text[row]
    offset = offset - text.offsets[row]
    return (data[offset:] if side else data[:offset][::-1])[:_MARGIN_BYTES].tobytes()


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the common prefix in bytes."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
