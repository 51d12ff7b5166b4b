"""N-gram language model scoring with Stupid Backoff.

See Brants et al., "Large language models in machine translation", 2007. There is one count table
per n-gram length. The tables are hash-partitioned and joined to the documents' exploded n-grams
(see :mod:`clinicrelay.llm.counts`), so the full model is never loaded on a single machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    positions_within_rows,
    occurrence_counts,
)
from clinicrelay.llm.counts import (
    BLOCK_BYTES,
    Corpus,
    CountLookup,
    join_counts,
    measure_corpus,
)
from clinicrelay.llm.frames import sanitize_text
from clinicrelay.llm.words import split_words

_START_OF_TEXT = 1


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document, returning (id, n_words, unseen_words, log_score, perplexity).

    A word's score is count(context + word) / count(context) for the longest context it was seen
    with, multiplied by ``discount`` for each backoff step. A context has up to ``order - 1`` tokens
    and may begin with the start-of-text token. An out-of-vocabulary word backs off once more, to
    1 / (training word count + 1). ``log_score`` is the sum of the natural logs of the word scores,
    and ``perplexity`` is exp(-log_score / n_words); lower means closer to the training corpus.

    Counts come from all of ``training``. If it is omitted, each row is scored against all *other*
    rows of ``docs`` (leave-one-out), since a document included in the counts would never back off.

    Returns one row per input row regardless of ID; duplicate rows count as separate documents. A
    document with no words has a ``log_score`` of 0 and a null ``perplexity``.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")

    def build_corpus(df: DataFrame) -> Corpus:
        return measure_corpus(
            df.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
        )

    def explode_ngrams(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        return (ngrams.values for _, ngrams in _iter_ngrams(_tokenize(texts), order))

    leave_one_out = training is None

    def score_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        tokens = _tokenize(block["text"])
        totals = _sum_scores(
            tokens,
            _iter_ngram_counts(tokens, order, lookup_counts, leave_one_out),
            discount,
        )
        return pa.table({"id": block["id"], **totals})

    corpus = build_corpus(docs)
    schema = f"id {corpus.rows.dtypes[0][1]}, n_words BIGINT, unseen_words BIGINT, log_score DOUBLE"
    training_corpus = None if leave_one_out else build_corpus(training)
    return join_counts(
        corpus, explode_ngrams, score_block, schema, training_corpus, block_bytes
    ).select(
        F.col("id").alias(id_col),
        "n_words",
        "unseen_words",
        "log_score",
        F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity"),
    )


def _tokenize(texts: pa.ChunkedArray) -> Ragged:
    words = split_words(texts)
    tokens = np.insert(words.values, words.offsets[:-1], _START_OF_TEXT)
    return Ragged(tokens, words.offsets + np.arange(len(words) + 1))


def _iter_ngrams(tokens: Ragged, order: int) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield (mask of tokens that end an n-gram, n-gram hashes) for each n from 0 to ``order``.

    The empty n-gram ends at every word, so its count is the number of words.
    """
    position = positions_within_rows(tokens.lengths())
    hashes = np.zeros_like(tokens.values)
    yield position > 0, tokens.holding(hashes).where(position > 0)
    for length in range(1, order + 1):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens.values)
        is_ngram_end = position >= length - 1
        yield is_ngram_end, tokens.holding(hashes).where(is_ngram_end)


def _iter_ngram_counts(
    tokens: Ragged, order: int, lookup_counts: CountLookup, leave_one_out: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each :func:`_iter_ngrams` mask with the count of the n-gram ending at each token."""
    for length, (is_ngram_end, ngrams) in enumerate(_iter_ngrams(tokens, order)):
        counts = np.zeros(len(is_ngram_end))
        counts[is_ngram_end] = lookup_counts(length, ngrams.values)
        if leave_one_out:
            counts[is_ngram_end] -= occurrence_counts(ngrams)
        yield is_ngram_end, counts


def _sum_scores(
    tokens: Ragged,
    ngram_counts: Iterator[tuple[np.ndarray, np.ndarray]],
    discount: float,
) -> dict[str, np.ndarray]:
    is_word, context_counts = next(ngram_counts)
    scores = 1 / (context_counts + 1)
    is_unseen = is_word.copy()
    for is_ngram_end, counts in ngram_counts:
        is_seen = (counts > 0) & (context_counts > 0)
        np.multiply(scores, discount, out=scores, where=is_ngram_end)
        np.divide(counts, context_counts, out=scores, where=is_seen)
        is_unseen &= ~is_seen
        context_counts = np.roll(counts, 1)
    return {
        "n_words": tokens.lengths() - 1,
        "unseen_words": tokens.holding(is_unseen).sums(np.int64),
        "log_score": tokens.holding(np.log(scores)).where(is_word).sums(),
    }
