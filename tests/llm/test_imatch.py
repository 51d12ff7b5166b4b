import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clinicrelay.llm.imatch import build_lexicon, fingerprint, estimate_jaccard
from clinicrelay.llm.words import split_words
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    plain_words,
    generate_text,
    words,
)

TEXTS = [f"the {generate_text(seed, 200)}" for seed in range(300)]
DOCUMENT_FREQUENCIES = Counter(
    word for text in TEXTS for word in set(plain_words(text))
)
TERMS = {
    word
    for word, n in DOCUMENT_FREQUENCIES.items()
    if n >= 2 and 1.5 <= math.log(300 / n) <= 9
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS))


def compute_similarities(spark, lexicon, pairs):
    pairs_df = spark.createDataFrame(pairs, "one STRING, other STRING")
    similarities = pairs_df.select(
        estimate_jaccard(fingerprint("one", lexicon), fingerprint("other", lexicon))
    )
    return [value for (value,) in similarities.collect()]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    expected = split_words(pa.array(sorted(TERMS))).values
    assert lexicon.value[0].tolist() == sorted(expected.tolist())


def test_fingerprint_ignores_order_case_stop_words_and_unknown_words(spark, lexicon):
    reordered = " ".join(sorted(TEXTS[0].upper().split()[1:] * 2)) + " misspeltt"
    missing_one_term = " ".join(
        w for w in TEXTS[0].split() if w != max(TERMS & {*TEXTS[0].split()})
    )
    reordered_score, missing_term_score = compute_similarities(
        spark, lexicon, [(TEXTS[0], reordered), (TEXTS[0], missing_one_term)]
    )
    assert reordered_score == 1 and 0.8 < missing_term_score < 1


@pytest.mark.parametrize("length", [60, 1500])
def test_estimate_approximates_exact_jaccard_for_short_and_long_texts(
    spark, lexicon, length
):
    def make_pair(seed):
        n_shared = length * (seed % 4) // 4
        return generate_text(seed, length), " ".join(
            words(seed, n_shared) + words(f"new{seed}", length - n_shared)
        )

    pairs = [make_pair(seed) for seed in range(200)]
    term_sets = [[TERMS & set(plain_words(text)) for text in texts] for texts in pairs]
    exact_jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in term_sets]
    )
    errors = compute_similarities(spark, lexicon, pairs) - exact_jaccard
    assert abs(errors.mean()) < 0.1 and np.abs(errors).mean() < 0.15


def test_texts_without_lexicon_terms_require_exact_match(spark, lexicon):
    pairs = [(None, ""), ("?!", "?!"), ("the", "the the"), ("", TEXTS[0])]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 0, 0]


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    for corpus in (docs, docs.limit(0)):
        fingerprints = docs.select(fingerprint("text", build_lexicon(corpus))).collect()
        assert {len(value) for (value,) in fingerprints} == {512} and len(
            set(fingerprints)
        ) == 10


def test_rejects_lexicon_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match=f"holds {len(TERMS)} terms"):
        build_lexicon(documents(spark, TEXTS), max_terms=100)
