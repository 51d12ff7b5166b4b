"""Tests for quality scoring. Low-quality examples are intentionally corrupted synthetic text."""

from itertools import product

import numpy as np
import pytest

from clinicrelay.llm.arrays import Ragged
from clinicrelay.llm.crf import LinearChainCRF
from clinicrelay.llm.quality import fit_quality, score_quality
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    collect_by_id,
    documents,
    words,
)

CORRUPTIONS = [
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " | ".join(tokens),
    lambda tokens: "$$$ ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:4] for _ in range(6)),
]


def make_line(seed, is_clean):
    tokens = words(seed, 6 + seed % 30)
    return (
        " ".join(tokens).capitalize() + "."
        if is_clean
        else CORRUPTIONS[seed // 10 % 4](tokens)
    )


def text(seed):
    return "\n".join(make_line(10 * seed + n, seed % 3) for n in range(1 + seed % 7))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, int(n % 3 > 0)) for n in range(240)]
    labels = spark.createDataFrame(rows, "doc_id BIGINT, quality INT")
    return fit_quality(documents(spark, [text(n) for n in range(240)]), labels)


def enumerate_label_sequences(crf, chain):
    """Return all possible label sequences for a chain and their probabilities."""
    sequences = np.array(list(product((0, 1), repeat=len(chain))), int)
    transition_scores = crf.transitions[sequences[:, :-1], sequences[:, 1:]].sum(axis=1)
    potentials = np.exp(sequences @ (chain @ crf.weights) + transition_scores)
    return sequences, potentials / potentials.sum()


def test_crf_marginals_and_gradients_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = Ragged(rng.normal(size=(12, 3)), np.array([0, 1, 1, 8, 12]))
    labels = rng.integers(2, size=12)
    expected = [
        probs @ sequences
        for sequences, probs in (
            enumerate_label_sequences(crf, chain) for chain in chains
        )
    ]
    assert crf.marginals(chains) == pytest.approx(np.concatenate(expected))

    def compute_loss():
        labeled_distributions = zip(
            (enumerate_label_sequences(crf, chain) for chain in chains),
            chains.holding(labels),
        )
        return -sum(
            np.log(probs[(sequences == target).all(axis=1)][0])
            for (sequences, probs), target in labeled_distributions
        )

    for weights, gradient in zip(vars(crf).values(), crf.gradients(chains, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_classifies_unseen_documents_correctly(spark, model):
    ids = range(1000, 1200)
    scores = collect_by_id(
        score_quality(documents(spark, [text(n) for n in ids], ids), model), "score"
    )
    assert {n: score >= 0.3 for n, score in scores.items()} == {
        n: n % 3 > 0 for n in ids
    }


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    line_labels = [True] * 6 + [False] * 6 + [True] * 6
    lines = [make_line(7 * n, is_clean) for n, is_clean in enumerate(line_labels)]
    row = score_quality(documents(spark, ["\n \n".join(lines)]), model).first()
    predictions = [score >= 0.5 for score in row.line_scores]
    assert all(predictions[:5]) and not any(predictions[7:11]) and all(predictions[13:])
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_scores_every_edge_case_row(spark, model):
    docs = make_edge_case_documents(spark)
    scored = score_quality(docs, model)
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    blank_docs = scored.where("doc_id BETWEEN 2 AND 4").select("score", "line_scores")
    assert blank_docs.collect() == [(0.0, [])] * 3
    assert_extra_columns_preserved(scored)
    assert score_quality(docs.limit(0), model).collect() == []


def test_model_without_training_labels_predicts_uniform_probability(spark):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id BIGINT, quality INT")
    untrained_model = fit_quality(make_edge_case_documents(spark), labels)
    assert score_quality(
        documents(spark, [text(4)]), untrained_model
    ).first().score == pytest.approx(0.5)
