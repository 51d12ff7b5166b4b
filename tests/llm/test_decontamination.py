import math
from collections import Counter

import numpy as np
import pytest

from clinicrelay.llm.arrays import random_bits
from clinicrelay.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    drop_contaminated,
    flag_contaminated,
    window_simhashes,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    collect_by_id,
    documents,
    replace_words,
    reference_shingles,
    plain_words,
    generate_text,
)


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, text STRING")


def reference_max_similarity(text, item, items):
    doc_freqs = Counter(
        shingle for item_text in items for shingle in reference_shingles(item_text, 2)
    )

    def sum_tfidf(shingles):
        idf = {
            key: 1 + math.log((1 + len(items)) / (1 + doc_freqs[key]))
            for key in shingles
        }
        return sum(count * idf[key] for key, count in shingles.items())

    item_shingles = reference_shingles(item, 2)
    tokens = plain_words(text)
    width = len(plain_words(item))
    windows = [" ".join(tokens[start : start + width]) for start in range(len(tokens))]
    return max(
        sum_tfidf(reference_shingles(window, 2) & item_shingles) for window in windows
    ) / sum_tfidf(item_shingles)


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = random_bits(50, 0)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, False)) for n in range(3000)
    ]
    probes = np.resize(indexed, 3000) ^ np.uint64(flip_masks)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    actual = np.unique(HammingIndex(indexed, radius).search(probes).T, axis=0)
    assert len(expected) and np.array_equal(actual, expected)


@pytest.mark.parametrize("size", [1, 6, 255, 300])
def test_window_simhash_is_bitwise_majority_of_hashes(size):
    hashes = random_bits(700, 3) | 1
    (actual,) = window_simhashes(hashes, [size])
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size for start in range(701 - size)
    ]
    assert actual.tolist() == [
        sum(1 << int(bit) for bit in np.flatnonzero(m)) for m in majorities
    ]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(size_bits=9, radius=0, portion_bytes=20_000)],
)
def test_finds_all_leaks_at_correct_offsets_without_false_positives(spark, search):
    items = [generate_text(f"item{size}", size) for size in [*range(5, 70), 400]]
    texts = [
        f"{generate_text(n, 131 * n)} {item.upper().replace(' ', ',  ')}\n{generate_text(-n, n % 3)}"
        for n, item in enumerate(items)
    ]
    clean_texts = [generate_text("clean", 500), items[-1][:900], items[-1][900:]]
    docs = documents(spark, texts + clean_texts)
    benchmark = make_benchmark(spark, items)
    leaks = collect_by_id(flag_contaminated(docs, benchmark, search), "leaks")
    assert [leaks[n] for n in range(len(leaks))] == [
        *[[(n, 131 * n, 1.0)] for n in range(len(items))],
        *[[]] * 3,
    ]


def test_fuzzy_matches_are_consistent_with_brute_force_search(spark):
    items = [
        f"which of these is true {generate_text(f'q{n}', 30 + n)}" for n in range(30)
    ]
    texts = [
        f"{generate_text(n, 20)} {replace_words(items[n % 30], n, 1 + n // 30)}"
        for n in range(180)
    ]
    leaks = collect_by_id(
        flag_contaminated(documents(spark, texts), make_benchmark(spark, items)),
        "leaks",
    )
    max_similarities = [
        reference_max_similarity(text, items[n % 30], items)
        for n, text in enumerate(texts)
    ]
    for n, doc_leaks in leaks.items():
        assert all(leak.item_id == n % 30 for leak in doc_leaks)
        assert all(
            0.8 <= leak.similarity <= max_similarities[n] + 1e-9 for leak in doc_leaks
        )
    assert min(max_similarities) < 0.75
    assert np.mean([bool(leaks[n]) for n in leaks if max_similarities[n] >= 0.9]) >= 0.9


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = make_edge_case_documents(spark)
    tail = " ".join(generate_text("long", 150_000).split()[-30:])
    items = [
        None,
        "",
        "ba",
        tail,
        generate_text("other", 20),
        generate_text("nameless", 20),
        generate_text("twice", 20),
    ]
    benchmark = make_benchmark(spark, items).selectExpr(
        "nullif(item_id, 4) AS item_id", "text"
    )
    clean_docs = drop_contaminated(docs, benchmark.union(benchmark))
    assert clean_docs.columns == docs.columns
    assert Counter(row.doc_id for row in clean_docs.collect()) == Counter(
        [2, 3, 4, 5, 7, 8, 9, None]
    )

    unflagged = flag_contaminated(docs, benchmark.limit(0))
    assert [row.contaminated for row in unflagged.collect()] == [False] * docs.count()
    assert_extra_columns_preserved(unflagged)
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []
