from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicrelay.llm.arrays import (
    Ragged,
    hash_spans,
    lengths_to_offsets,
    occurrence_counts,
    slice_by_bytes,
    row_value_counts,
)
from clinicrelay.llm.words import shingles, split_words
from tests.llm.support import reference_shingles, plain_words

TEXTS = st.lists(st.none() | st.text("aAbéÉж9 _.\n😀", max_size=40), max_size=8)


def encode_by_first_occurrence(rows):
    """Dictionary-encode values in first-seen order, so that comparisons depend only on equality."""
    codes = {}
    return [[codes.setdefault(value, len(codes)) for value in row] for row in rows]


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_matches_regex_tokenizer(texts):
    assert encode_by_first_occurrence(
        split_words(pa.array(texts, pa.string()))
    ) == encode_by_first_occurrence(map(plain_words, texts))


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, size):
    batch_shingles = shingles(split_words(pa.array(texts, pa.string())), size)
    for text, row in zip(texts, batch_shingles):
        assert (
            row.tolist()
            == shingles(split_words(pa.array([text or ""])), size).values.tolist()
        )
        assert list(Counter(row.tolist()).values()) == list(
            reference_shingles(text, size).values()
        )


def test_cjk_text_is_tokenized_per_character():
    assert encode_by_first_occurrence(
        split_words(pa.array(["中文abc中", "ABC 文"]))
    ) == [[0, 1, 2, 0], [2, 1]]


def test_span_hash_uses_all_span_bytes_and_ignores_adjacent_bytes():
    variants = [
        b"a" * position + b"b" + b"a" * (39 - position) for position in range(40)
    ]
    variants += [b"\0" * length for length in range(20)]
    offsets = lengths_to_offsets([len(variant) for variant in variants * 2])
    hashes = hash_spans(
        np.frombuffer(b"".join(variants * 2), np.uint8), offsets[:-1], offsets[1:]
    )
    assert encode_by_first_occurrence([hashes]) == [list(range(60)) * 2]


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=5))
def test_values_are_counted_per_row(rows):
    ragged = Ragged(
        np.uint64(sum(rows, [])), lengths_to_offsets([len(row) for row in rows])
    )
    distinct, counts = row_value_counts(ragged)
    assert [dict(zip(*pair)) for pair in zip(distinct, distinct.holding(counts))] == [
        Counter(row) for row in rows
    ]
    assert occurrence_counts(ragged).tolist() == [
        row.count(value) for row in rows for value in row
    ]
    assert ragged.sums().tolist() == [sum(row) for row in rows]


def test_slice_by_bytes_covers_all_rows_in_small_batches():
    texts = pa.array(["ab", None, "c" * 50, "de", "fg", ""])
    assert slice_by_bytes(texts, 4) == [slice(0, 3), slice(3, 5), slice(5, 6)]
