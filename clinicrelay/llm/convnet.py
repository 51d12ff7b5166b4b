"""A small convolutional text classifier in NumPy.

See Kim, "Convolutional neural networks for sentence classification", 2014. Filters of several
widths are convolved over word embeddings, max-pooled over time and fed to a logistic output layer.
Hash embeddings replace a vocabulary: each word maps to three rows of one table, so words that
collide on one row still differ in the others. A word's embedding is the sum of its whole-word and
stem embeddings, which lets the network generalise to unseen word forms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clinicrelay.llm.arrays import Ragged, hash_spans, mix64, row_value_counts
from clinicrelay.llm.training import Adam, sigmoid
from clinicrelay.llm.words import shingles, split_words

KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_ROW_BITS, _ROWS_PER_WORD, _ROW_SIZE = 20, 3, 4
_EMBEDDING_DIM = _ROWS_PER_WORD * _ROW_SIZE
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Filters are padded to the maximum width. This mask selects the weights within each actual width.
_KERNEL_MASK = np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[
    :, None
] * _EMBEDDING_DIM > range(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM)
# A word is encoded in 64 bits: the high bits hash the whole word, the low bits its prefix (stem).
_WHOLE = np.uint64(2**64 - 2**24)
_STEM = np.uint64(2**24 - 1)
_STEM_BYTES = 4
# Token 0 pads the end of a text. It maps to embedding row 0, which is kept at zero.
_PADDING = np.zeros(_MAX_KERNEL_WIDTH, np.uint64)

_WORDS_PER_BATCH = 4096
_BATCH_TEXTS, _EPOCHS, _MIN_STEPS = 32, 3, 200
_WORD_DROPOUT = 0.2
_LAYER_RATE, _EMBEDDING_RATE = 0.01, 0.1


@dataclass(frozen=True)
class ConvNet:
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, words: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each row of encoded words."""
        return self.forward(np.stack([self.pool(text) for text in words]))[2]

    def pool(self, words: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the window with the maximum activation for each filter."""
        indices = _embedding_rows(
            np.concatenate([words, _PADDING]) & np.uint64([[_WHOLE], [_STEM]])
        )
        running_max = np.full(len(self.filters), -np.inf)
        max_positions = np.zeros(len(self.filters), int)
        for start in range(0, len(words) + 1, _WORDS_PER_BATCH):
            batch = indices[:, start : start + _WORDS_PER_BATCH + _MAX_KERNEL_WIDTH - 1]
            vectors = np.add(*self.embeddings.take(batch, axis=0)).reshape(
                -1, _EMBEDDING_DIM
            )
            num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
            windows = np.concatenate(
                [vectors[k : k + num_windows] for k in range(_MAX_KERNEL_WIDTH)], axis=1
            )
            activations = self.filters @ windows.T
            batch_max = activations.max(axis=1)
            max_positions = np.where(
                batch_max > running_max,
                start + activations.argmax(axis=1),
                max_positions,
            )
            running_max = np.maximum(running_max, batch_max)
        return indices[:, max_positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)]

    def forward(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass on a batch, returning (window embeddings, activations, scores)."""
        windows = (
            self.embeddings[pooled]
            .sum(axis=1)
            .reshape(len(pooled), *self.filters.shape)
        )
        hidden = np.maximum((windows * self.filters).sum(axis=2) + self.filter_bias, 0)
        return (
            windows,
            hidden,
            sigmoid((hidden * self.output).sum(axis=1) + self.output_bias),
        )

    def gradients(self, pooled: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean log loss gradients for the pooled embedding rows, then each later layer."""
        windows, hidden, scores = self.forward(pooled)
        grad_logits = (scores - labels) / len(labels)
        grad_conv = grad_logits[:, None] * self.output * (hidden > 0)
        grad_windows = grad_conv[:, None, :, None] * self.filters
        return [
            grad_windows.repeat(2, axis=1).reshape(*pooled.shape, _ROW_SIZE),
            (grad_conv[:, :, None] * windows).sum(axis=0) * _KERNEL_MASK,
            grad_conv.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]


def encode_words(texts: pa.Array) -> Ragged:
    """Tokenize each text and encode each word as a combined whole-word and stem hash."""

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        stem_hashes = hash_spans(data, starts, np.minimum(ends, starts + _STEM_BYTES))
        return hash_spans(data, starts, ends) & _WHOLE | stem_hashes & _STEM

    return split_words(texts, encode)


def fit_convnet(words: Ragged, labels: np.ndarray, seed: int = 0) -> ConvNet:
    """Train all layers by mini-batch gradient descent. With no examples, all scores are near 0."""
    rng = np.random.default_rng(seed)
    train_indices = _deduplicate_examples(words, labels)
    model = _initialize_network(words, labels, train_indices, rng)
    optimiser = Adam(
        [model.filters, model.filter_bias, model.output, model.output_bias], _LAYER_RATE
    )
    num_batches = math.ceil(len(train_indices) / _BATCH_TEXTS)
    for _ in range(max(_EPOCHS, _MIN_STEPS // num_batches) if num_batches else 0):
        for batch in np.array_split(rng.permutation(train_indices), num_batches):
            texts = [
                words[row][rng.random(len(words[row])) > _WORD_DROPOUT] for row in batch
            ]
            pooled = np.stack([model.pool(text) for text in texts])
            grad_embeddings, *grad_layers = model.gradients(pooled, labels[batch])
            optimiser.descend(grad_layers)
            np.subtract.at(
                model.embeddings,
                pooled,
                (_EMBEDDING_RATE * grad_embeddings).astype(np.float32),
            )
            model.embeddings[0] = 0
    return model


def _embedding_rows(terms: np.ndarray) -> np.ndarray:
    hashes = mix64(terms)
    shifted = [hashes >> _ROW_BITS * row for row in range(_ROWS_PER_WORD)]
    return (np.stack(shifted, axis=-1) & ((1 << _ROW_BITS) - 1)).view(np.int64)


def _deduplicate_examples(words: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return one index per (label, MinHash), as near-duplicates make rare words look predictive."""
    min_hashes = np.uint64([row.min(initial=2**64 - 1) for row in shingles(words, 5)])
    return np.unique(min_hashes ^ labels.astype(np.uint64), return_index=True)[1]


def _initialize_network(
    words: Ragged,
    labels: np.ndarray,
    train_indices: np.ndarray,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize the weights so that filters activate on words associated with label 1.

    Max pooling propagates gradients only to the window with the maximum activation. With random
    initialization it would rarely select the few discriminative words in a long text, and the
    network would overfit to rare words instead.
    """
    embeddings = np.zeros((1 << _ROW_BITS, _ROW_SIZE), np.float32)
    doc_terms = row_value_counts(words)[0]
    doc_terms = doc_terms.where(np.isin(doc_terms.owners(), train_indices))
    for mask in (_WHOLE, _STEM):
        terms, purity = _find_discriminative_terms(
            doc_terms.values & mask, labels[doc_terms.owners()] == 1
        )
        np.maximum.at(embeddings[:, 0], _embedding_rows(terms), purity[:, None])
    filters = rng.normal(0, 0.05, _KERNEL_MASK.shape)
    filters[:, ::_ROW_SIZE] += 1 / _ROWS_PER_WORD
    num_filters = len(filters)
    filters = (filters * _KERNEL_MASK).astype(np.float32)
    return ConvNet(
        embeddings,
        filters,
        np.full(num_filters, 0.1),
        np.full(num_filters, 0.3),
        np.array([-5.0]),
    )


def _find_discriminative_terms(
    occurrences: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms significantly associated with label 1 (G-test) and their purity, from 0 to 1."""
    terms, positive_counts = np.unique(occurrences[is_positive], return_counts=True)
    vocabulary, total_counts = np.unique(occurrences, return_counts=True)
    total_counts = total_counts[np.searchsorted(vocabulary, terms)]
    base_rate = (positive_counts.sum() + 1) / (len(occurrences) + 2)
    positive_rate = positive_counts / total_counts
    llr = positive_counts * np.log(positive_rate / base_rate)
    llr += (total_counts - positive_counts) * np.log(
        np.maximum(1 - positive_rate, 1e-12) / (1 - base_rate)
    )
    is_significant = (positive_rate > base_rate) & (llr > np.log1p(len(vocabulary)))
    return (
        terms[is_significant],
        ((positive_rate[is_significant] - base_rate) / (1 - base_rate)) ** 2,
    )
