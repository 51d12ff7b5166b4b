"""Vectorized character classification, word tokenization and shingling for batches of texts.

A word is a run of letters, digits and combining marks, compared in lower case. In scripts that are
written without spaces, each character is a word. Words and shingles are stored as 64-bit hashes.
"""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicrelay.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    from_binary,
    hash_spans,
    leading_bytes,
    mix64,
    lengths_to_offsets,
    slice_by_bytes,
)

# Character kinds. DIGIT and above are word characters.
KINDS = SPACE, PUNCTUATION, EXCLAMATION, SYMBOL, DIGIT, LOWER, UPPER, UNSPACED = range(
    8
)

# Unicode character name prefixes for scripts written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] == "N":
        return DIGIT
    if category[0] in "LM":
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
            return UNSPACED
        return UPPER if category == "Lu" else LOWER
    if character in "!?¡¿！？":
        return EXCLAMATION
    return PUNCTUATION if character in ".,;:'\"()-–—‘’“”«»…、。，" else SYMBOL


_ASCII_KINDS = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with the kind of the character it belongs to."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encoded = leading_bytes(data, lead_offsets, widths).astype("<u4")
    distinct, inverse = np.unique(encoded, return_inverse=True)
    multibyte_kinds = np.uint8(
        [_classify_character(code.decode()) for code in distinct.view("S4")]
    )[inverse]
    for byte_index in range(4):
        kinds[lead_offsets + np.minimum(byte_index, widths - 1)] = multibyte_kinds
    return kinds


def mark_character_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def word_spans(text: Ragged, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of every word."""
    in_word = kinds >= DIGIT
    is_unspaced = kinds == UNSPACED
    continues_word = np.zeros(len(kinds) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[1:-1] &= ~(
        (is_unspaced[1:] | is_unspaced[:-1]) & mark_character_starts(text.values[1:])
    )
    continues_word[text.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, encode: Callable = hash_spans
) -> Ragged:
    """Tokenize each text into a sequence of words hashed by ``encode(bytes, starts, ends)``."""
    hashes, lengths = [], []
    for rows in slice_by_bytes(texts):
        text = from_binary(pc.utf8_lower(texts[rows]))
        starts, ends = word_spans(text, classify_characters(text.values))
        hashes.append(encode(text.values, starts, ends))
        lengths.append(np.diff(np.searchsorted(starts, text.offsets)))
    return Ragged(np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths)))


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash each ``size``-word shingle in order. Shorter texts yield one, and empty texts none."""
    lengths = words.lengths()
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(words.values))
    hashes = words.values.copy()
    for shift in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += words.values[shift:] * (remaining[:-shift] > shift)
    is_shingle_start = remaining >= size
    is_shingle_start[words.offsets[:-1][lengths > 0]] = True
    return words.holding(mix64(hashes)).where(is_shingle_start)


def inverse_document_frequency(doc_freq: np.ndarray | int, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of terms that occur in ``doc_freq`` of ``num_docs`` documents."""
    return 1 + np.log((1 + num_docs) / (1 + doc_freq))
