"""Document fingerprinting using I-Match with randomised lexicons.

Based on Chowdhury et al., 2002, and Kolcz, Chowdhury and Alspector, 2004. The lexicon contains the
terms whose inverse document frequency (IDF) is within a band, excluding both stop words and typos.
A signature is a hash of a text's sorted, distinct lexicon terms. Changing one term changes it, so a
fingerprint also includes signatures for random subsets of the lexicon. The subsets get
progressively smaller, so that some signatures are unaffected by an edit regardless of text length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.columns import let
from clinicrelay.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted,
    from_binary,
    hash_spans,
    mix64,
    random_bits,
    positions_within_rows,
    slice_by_bytes,
    row_value_counts,
)
from clinicrelay.llm.frames import make_text_udf, sanitize_text
from clinicrelay.llm.words import split_words
from clinicrelay.storage import scratch_tables

NUM_SIGNATURES = 64
# Subset k samples terms with probability exp(-k / _SUBSAMPLING_SCALE); subset 0 has every term.
_SUBSAMPLING_SCALE = 8
_SIGNATURE_DIGITS = 8
_EMPTY_SIGNATURE = b"0" * _SIGNATURE_DIGITS

# Term hashes in ascending order, and a subset membership bitmask for each term.
Lexicon = Broadcast[tuple[np.ndarray, np.ndarray]]


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = (1.5, 9.0),
    min_documents: int = 2,
    seed: int = 0,
    max_terms: int = 8_000_000,
    text_col: str = "text",
) -> Lexicon:
    """Broadcast the terms whose IDF, ln(row count / document frequency), is within ``idf_band``.

    A term must also appear in at least ``min_documents`` documents. The band bounds the lexicon at
    any corpus size: it has at most exp(upper bound) times as many terms as the average document, at
    16 bytes each. A lexicon over ``max_terms`` raises ValueError rather than being truncated.
    Null texts and duplicate rows count as documents. Empty input produces an empty lexicon.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "term BIGINT, holders BIGINT"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))
    in_band = F.log(texts.count() / F.col("holders")).between(*idf_band)
    with scratch_tables(docs.sparkSession) as materialize:
        selected_terms = materialize(
            doc_freqs.where(in_band & (F.col("holders") >= min_documents))
        )
        if (num_terms := selected_terms.count()) > max_terms:
            raise ValueError(
                f"The band holds {num_terms} terms; lower its upper end or raise max_terms"
            )
        terms = np.sort(
            selected_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
        )

    subset_masks = np.zeros_like(terms)
    for subset, salt in enumerate(random_bits(NUM_SIGNATURES, seed)):
        in_subset = mix64(terms + salt) >> 32 < 2**32 * math.exp(
            -subset / _SUBSAMPLING_SCALE
        )
        subset_masks |= in_subset.astype(np.uint64) << subset
    return docs.sparkSession.sparkContext.broadcast((terms, subset_masks))


def fingerprint(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the text's 64 concatenated signatures, each eight hex digits (zeros if no terms).

    The result depends only on the set of lexicon terms in the text. A text with none, such as a
    null or empty one, uses a hash of its bytes as its first signature and only matches exactly.
    """
    return make_text_udf(lambda texts: _fingerprints(texts, *lexicon.value), "string")(
        text
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Subset sizes decay geometrically, so texts with similarity J match on about -8 ln(1 - J)
    non-empty signatures regardless of length. Identical fingerprints give 1, and no matches give 0.
    """

    def split_signatures(digits: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.lit(NUM_SIGNATURES * _SIGNATURE_DIGITS),
            F.lit(_SIGNATURE_DIGITS),
        )
        return F.transform(
            starts, lambda start: F.substring(digits, start, _SIGNATURE_DIGITS)
        )

    def size_to_similarity(flags: Column) -> Column:
        return 1 - F.exp(-F.size(flags) / _SUBSAMPLING_SCALE)

    def estimate(matches: Column) -> Column:
        return size_to_similarity(
            F.filter(matches, lambda is_match: is_match)
        ) / size_to_similarity(F.array_compact(matches))

    signatures = [
        let(F.to_binary(column, F.lit("utf-8")), split_signatures)
        for column in (left, right)
    ]
    matches = F.zip_with(
        *signatures,
        lambda a, b: F.when(F.greatest(a, b) != F.lit(_EMPTY_SIGNATURE), a == b),
    )
    return let(matches, estimate)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        doc_terms = np.concatenate(
            [
                row_value_counts(split_words(texts[rows]))[0].values
                for rows in slice_by_bytes(texts)
            ]
        )
        terms, doc_freqs = np.unique(doc_terms, return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "holders": doc_freqs})


def _fingerprints(
    texts: pa.Array, lexicon: np.ndarray, subset_masks: np.ndarray
) -> pa.Array:
    terms = row_value_counts(split_words(texts))[0]
    in_lexicon, positions = search_sorted(lexicon, terms.values)
    terms = terms.where(in_lexicon)
    mask_bytes = np.ascontiguousarray(
        subset_masks[positions[in_lexicon]].view(np.uint8).reshape(-1, 8).T
    )
    signatures = np.zeros((len(texts), NUM_SIGNATURES), ">u4")
    for subset in range(NUM_SIGNATURES):
        subset_terms = terms.where(mask_bytes[subset // 8] & (1 << subset % 8) != 0)
        positional_hashes = mix64(
            subset_terms.values
            + positions_within_rows(subset_terms.lengths()).view(np.uint64)
            * GOLDEN_GAMMA
        )
        signatures[:, subset] = (
            subset_terms.holding(positional_hashes).sums(np.uint64) >> 32
        )

    text_bytes = from_binary(texts)
    fallback_rows = np.flatnonzero(terms.lengths() == 0)
    signatures[fallback_rows, 0] = (
        hash_spans(
            text_bytes.values,
            text_bytes.offsets[fallback_rows],
            text_bytes.offsets[fallback_rows + 1],
        )
        >> 32
    )
    # Force the first signature to be nonzero so there is always at least one to compare.
    signatures[:, 0] |= 1
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())
