"""Line-level document quality scoring.

A conditional random field (CRF) labels each line good or bad from its own features and those of
the adjacent lines. A document's score is the length-weighted mean of its lines' forward-backward
marginals, which is the expected fraction of its text that is good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm import words
from clinicrelay.llm.arrays import (
    Ragged,
    from_binary,
    hash_spans,
    occurrence_counts,
    slice_by_bytes,
    row_value_counts,
)
from clinicrelay.llm.crf import LinearChainCRF, fit_crf
from clinicrelay.llm.frames import make_text_udf
from clinicrelay.llm.training import SampleLimits, sample_labelled_texts, clean_labels

_CHAIN_LINES = 32
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardise line features."""

    field: LinearChainCRF
    mean: np.ndarray
    spread: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=2000, text_bytes=6 << 20),
    max_lines: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a quality model on documents that ``labels`` marks as good (1) or bad (0).

    Training uses a sample within ``limits``, truncated to ``max_lines`` lines. Each line inherits
    its document's label. The lines are concatenated and split into sequences that cross document
    boundaries, so the CRF also sees transitions between good and bad text. Null ids and labels are
    ignored. With no labelled documents, the model gives every line a probability of 0.5.
    """
    valid_labels = clean_labels(labels, id_col, label_col)
    texts, doc_labels = sample_labelled_texts(
        docs, valid_labels, limits, id_col, text_col
    )
    lines, line_lengths = _split_lines(texts)
    lines = lines[:max_lines]
    line_labels = doc_labels[line_lengths.owners()[:max_lines]]
    features = _line_features(lines, np.minimum(line_lengths.offsets, max_lines))
    mean = features.sum(axis=0) / max(len(lines), 1)
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(lines), 1)) + 0.01
    sequence_offsets = np.append(np.arange(0, len(lines), _CHAIN_LINES), len(lines))
    inputs = _with_neighbour_features(Ragged((features - mean) / std, sequence_offsets))
    return QualityModel(fit_crf(inputs, line_labels), mean, std)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, the probability of each line being good.

    Texts are split on line feeds, lines are trimmed, and blank lines are dropped. A line is
    labelled good if it scores at least 0.5. Scores depend only on the full text, so identical texts
    get identical scores. Null or blank texts have no lines and score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines, line_lengths = _split_lines(texts)
        features = (
            _line_features(lines, line_lengths.offsets) - model.mean
        ) / model.spread
        line_scores = model.field.marginals(
            _with_neighbour_features(line_lengths.holding(features))
        )
        doc_scores = line_lengths.holding(
            line_scores * line_lengths.values
        ).sums() / np.maximum(line_lengths.sums(), 1)
        return pa.StructArray.from_arrays(
            [doc_scores, line_lengths.holding(line_scores).to_lists()], ["all", "lines"]
        )

    scores_col = unique_column_name(docs, "judged")
    scores = make_text_udf(score_batch, "struct<all: double, lines: array<double>>")(
        text_col
    )
    output_cols = {
        "score": F.col(scores_col)["all"],
        "line_scores": F.col(scores_col)["lines"],
    }
    return docs.withColumn(scores_col, scores).withColumns(output_cols).drop(scores_col)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return all trimmed, non-blank lines, and their lengths grouped by text."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(split.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    return lines.filter(lengths > 0), Ragged(lengths, split.offsets.to_numpy()).where(
        lengths > 0
    )


def _line_features(lines: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
    """Return each line's shape features, plus a flag for lines duplicated within their text."""
    shape_features = np.concatenate(
        [_shape_features(from_binary(lines[rows])) for rows in slice_by_bytes(lines)]
    )
    line_bytes = from_binary(lines)
    hashes = hash_spans(
        line_bytes.values, line_bytes.offsets[:-1], line_bytes.offsets[1:]
    )
    return np.column_stack(
        [shape_features, occurrence_counts(Ragged(hashes, text_offsets)) > 1]
    )


def _shape_features(lines: Ragged) -> np.ndarray:
    """Compute vocabulary-independent features: character classes, lengths and word repetition."""
    lengths = lines.lengths()
    char_classes = words.classify_characters(lines.values)
    class_fractions = [
        lines.holding(char_classes == char_class).sums(np.int32) / lengths
        for char_class in words.KINDS
    ]
    starts, ends = words.word_spans(lines, char_classes)
    terms = Ragged(
        hash_spans(lines.values, starts, ends), np.searchsorted(starts, lines.offsets)
    )
    word_counts = np.maximum(terms.lengths(), 1)
    repeats_previous = terms.values == np.roll(terms.values, 1)
    repeats_previous[terms.offsets[:-1][terms.lengths() > 0]] = False
    bigrams = words.shingles(terms, 2)
    return np.column_stack(
        [
            *np.sqrt(class_fractions),
            np.log(lengths),
            np.log1p(terms.holding(ends - starts).sums() / word_counts),
            terms.holding(ends - starts <= _SHORT_WORD_BYTES).sums() / word_counts,
            terms.holding(repeats_previous).sums() / word_counts,
            (bigrams.lengths() - row_value_counts(bigrams)[0].lengths()) / word_counts,
            char_classes[lines.offsets[:-1]] == words.UPPER,
            char_classes[lines.offsets[1:] - 1] == words.PUNCTUATION,
        ]
    )


def _with_neighbour_features(sequences: Ragged) -> Ragged:
    """Append the previous and next line's features within each sequence, plus a bias term."""
    current = sequences.values
    non_empty = sequences.lengths() > 0
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[sequences.offsets[:-1][non_empty]] = 0
    following[sequences.offsets[1:][non_empty] - 1] = 0
    return sequences.holding(
        np.column_stack([current, previous, following, np.ones(len(current))])
    )
