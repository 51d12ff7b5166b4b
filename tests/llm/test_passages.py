import re
from collections import Counter

import pyarrow as pa

from clinicrelay.algorithms.lookups import split_by_match
from clinicrelay.llm.arrays import from_binary
from clinicrelay.llm.passages import GEAR, remove_repeated_passages, split_chunks
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    collect_by_id,
    documents,
    replace_words,
    reference_shingles,
    generate_text,
)


def compute_chunks(*texts):
    data = from_binary(pa.array(texts))
    chunks = split_chunks(data, horizon=2)
    chunk_bytes = [
        data.values[start:end].tobytes()
        for start, end in zip(chunks.starts, chunks.ends)
    ]
    return list(chunks.digests.holding(chunk_bytes))


def reference_chunks(text):
    data, hashes = text.encode(), [0]
    for byte in data:
        hashes.append((2 * hashes[-1] + int(GEAR[byte])) % 2**16)
    word_starts = [match.start() for match in re.finditer(rb"(?s)\A.|(?<=\s)\S", data)]
    start_hashes = [hashes[offset] for offset in word_starts]
    window_minima = [
        min(start_hashes[max(n - 2, 0) : n + 3]) for n in range(len(word_starts))
    ]
    boundaries = [
        offset
        for offset, minimum in zip(word_starts, window_minima)
        if offset == 0 or hashes[offset] == minimum
    ]
    return [data[start:end] for start, end in zip(boundaries, [*boundaries[1:], None])]


def test_chunks_match_bytewise_rolling_hash_reference():
    texts = [generate_text(seed, seed) for seed in range(40)] + [
        "  lead\n\ntrail ",
        "a " * 50,
        "é",
    ]
    assert compute_chunks(*texts) == [reference_chunks(text) for text in texts]


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    before, after = compute_chunks(
        f"{prefix} {suffix}", f"shifted {prefix} put in between {suffix}"
    )
    assert len(before) > 150 and len(set(before) - set(after)) <= 6


def test_removes_later_duplicate_passages_and_preserves_other_text(spark):
    passages = [generate_text(f"p{n}", 51) for n in range(40)]
    phrase = generate_text("phrase", 14)
    prefixes = [f"{generate_text(n, n % 9)} 😀{n}" for n in range(120)]
    suffixes = [
        f"\n{n} {generate_text(500 + n, 30)} {phrase} {generate_text(1000 + n, 20)}"
        for n in range(120)
    ]
    texts = [f"{prefixes[n]} {passages[n % 40]}{suffixes[n]}" for n in range(120)]
    for row in remove_repeated_passages(documents(spark, texts)).collect():
        original = texts[row.doc_id]
        if row.doc_id < 40:
            assert (row.text, row.removed_chars, row.removed_spans) == (original, 0, [])
            continue
        ((start, end),) = row.removed_spans
        assert (
            row.text == original[:start] + original[end:]
            and row.removed_chars == end - start
        )
        assert row.text.endswith(suffixes[row.doc_id].strip())
        assert row.text.startswith(prefixes[row.doc_id])
        assert not reference_shingles(row.text, 20) & reference_shingles(
            passages[row.doc_id % 40], 20
        )


def test_removes_entire_passage_at_word_boundaries(spark):
    passages = [generate_text(f"p{n}", 51 + n) for n in range(60)]
    passages += [
        " ".join([f"{n}{generate_text(n, 1 + n % 4)}"] * 60) for n in range(12)
    ]
    originals = [
        f"{generate_text(n, 9)} x{n} {passage} y{n} z"
        for n, passage in enumerate(passages)
    ]
    # The preceding word shares a suffix, and the following word a prefix, with those in the original.
    mid_line = [f"éx{n} {passage} y{n}é" for n, passage in enumerate(passages)]
    own_line = [f"head{n}\n{passage}\ntail{n}" for n, passage in enumerate(passages)]
    docs = documents(spark, originals + mid_line + own_line + passages)
    indices = range(len(passages))
    expected = [
        *originals,
        *[f"éx{n} y{n}é" for n in indices],
        *[f"head{n}\n\ntail{n}" for n in indices],
        *["" for _ in indices],
    ]
    assert collect_by_id(remove_repeated_passages(docs), "text") == dict(
        enumerate(expected)
    )


def test_keeps_only_changed_word_of_near_duplicate(spark):
    segments = [[generate_text(f"{part}{n}", 60) for part in "abc"] for n in range(30)]
    originals = [" ".join(parts) for parts in segments]
    near_duplicates = [
        f"{a} {replace_words(b, n, 1)} {c}" for n, (a, b, c) in enumerate(segments)
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, originals + near_duplicates)), "text"
    )
    assert [actual[n] for n in range(30)] == originals
    assert all(re.fullmatch(rf"x{n}y\d+ ", actual[30 + n]) for n in range(30))


def test_rows_with_same_id_are_processed_independently(spark):
    passage_a = generate_text(1, 60)
    passage_b = generate_text(2, 60)
    unique_text = generate_text(3, 60)
    earlier_texts = [f"a {passage_a} b", f"a {passage_a} b", f"c {passage_b} d", None]
    later_texts = [
        f"e {passage_a} f",
        f"e {passage_a} f",
        f"g {passage_b} h",
        unique_text,
        None,
    ]
    docs = documents(
        spark, [*earlier_texts, *later_texts, passage_a], [1] * 4 + [2] * 5 + [None]
    )
    actual = Counter(row.text for row in remove_repeated_passages(docs).collect())
    assert actual == Counter(
        [*earlier_texts, "e f", "e f", "g h", unique_text, None, passage_a]
    )


def test_deduplicates_long_passages_in_sample_without_data_loss(spark, sample_dir):
    def hash_shingles(text, size):
        tokens = (text or "").split()
        return set(map(hash, zip(*(tokens[start:] for start in range(size)))))

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    before = collect_by_id(docs, "text")
    after = collect_by_id(remove_repeated_passages(docs), "text")
    seen_passages, seen_phrases = set(), set()
    for doc_id in sorted(before):
        passages = hash_shingles(after[doc_id], 50)
        phrases = hash_shingles(before[doc_id], 25)
        assert seen_passages.isdisjoint(passages)
        assert after[doc_id] == before[doc_id] or not seen_phrases.isdisjoint(phrases)
        seen_passages |= passages
        seen_phrases |= phrases
    vocabularies = [
        hash_shingles(" ".join(filter(None, texts.values())), 1)
        for texts in (before, after)
    ]
    assert vocabularies[0] == vocabularies[1]


def test_keeps_text_composed_of_previously_seen_short_phrases(spark):
    tokens = generate_text(0, 80).split()
    texts = [" ".join(tokens[start : start + 24]) for start in range(60)] + [
        " ".join(tokens)
    ]
    deduped = remove_repeated_passages(documents(spark, texts))
    assert collect_by_id(deduped, "text") == dict(enumerate(texts))


def test_handles_exact_duplicates_and_cjk_text_without_spaces(spark):
    text = generate_text(0, 60)
    ideographs = "".join(chr(0x4E00 + 37 * n) for n in range(90))
    texts = [text, text, f"{text} {text}", ideographs, f"前言{ideographs}"]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts, [5, 6, 7, 8, 9])), "text"
    )
    assert (actual[5], actual[6], actual[8]) == (text, "", ideographs)
    assert len(actual[7]) < len(text) / 2 and len(actual[9]) < 20


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_texts_without_duplicate_passages_are_not_shuffled(spark):
    texts = [generate_text(n, 60) for n in range(300)]
    deduped = remove_repeated_passages(documents(spark, [*texts, texts[0]]))
    assert {row.doc_id: row.text for row in deduped.collect()} == dict(
        enumerate([*texts, ""])
    )
    assert 0 < count_shuffled_rows(deduped._jdf.queryExecution().executedPlan()) < 10


def test_split_by_match_outputs_each_row_once_despite_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS id")
    lookup_keys = spark.range(0, 20_000, 2)
    candidates, unmatched = (
        split.collect() for split in split_by_match(df, "id", lookup_keys, bitmaps=1)
    )
    assert Counter(candidates + unmatched) == Counter(df.collect())
    assert set(candidates) > set(lookup_keys.collect()) and len(unmatched) > 5_000


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    deduped = remove_repeated_passages(docs)
    assert deduped.columns == [*docs.columns, "removed_spans", "removed_chars"]
    assert Counter(deduped.select(*docs.columns).collect()) == Counter(docs.collect())
    assert_extra_columns_preserved(deduped)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
