import math
from collections import Counter

import pytest

from clinicrelay.llm.backoff import backoff_scores
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    replace_words,
    plain_words,
    generate_text,
)


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        tokens = ("<s>", *plain_words(text))
        counts[()] += len(tokens) - 1
        for length in range(1, order + 1):
            counts.update(
                tokens[start : start + length]
                for start in range(len(tokens) - length + 1)
            )
    return counts


def reference_log_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    tokens = ("<s>", *plain_words(text))
    ends = range(2, len(tokens) + 1)
    return sum(math.log(score(tokens[max(end - order, 0) : end])) for end in ends)


def test_scores_match_hand_computed_values(spark):
    train_docs = documents(spark, ["a b c", "a b d", "b c"])
    (row,) = backoff_scores(documents(spark, ["A b c, a new"]), train_docs).collect()
    expected = (2 / 3) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 8) * (0.4**3 / 9)
    assert (row.n_words, row.unseen_words) == (5, 1)
    assert row.log_score == pytest.approx(math.log(expected))
    assert row.perplexity == pytest.approx(expected ** (-1 / 5))


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 2000), (5, 10**6)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [generate_text(seed, 3 * seed) for seed in range(30)] + [
        None,
        "the " * 700,
        "the " * 300,
    ]
    texts += [texts[9], replace_words(texts[20], 1, 6)]
    counts = count_ngrams(texts, order)
    rows = backoff_scores(
        documents(spark, texts), order=order, block_bytes=block_bytes
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id]
        other_counts = counts - count_ngrams([text], order)
        assert row.log_score == pytest.approx(
            reference_log_score(text, other_counts, order)
        )
        assert row.unseen_words == sum(
            not other_counts[word,] for word in plain_words(text)
        )


def test_scores_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    rows = backoff_scores(docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert {row[1:] for row in rows if row.doc_id in (2, 3, 4, 5)} == {
        (0, 0, 0.0, None)
    }
    assert all(row.perplexity < 1.5 for row in rows if row.doc_id == 1)
    assert [row.n_words for row in rows if row.doc_id == 6] == [150_000]
    assert backoff_scores(docs.limit(0)).collect() == []
    assert (
        backoff_scores(documents(spark, ["a"]), docs.limit(0)).first().unseen_words == 1
    )
