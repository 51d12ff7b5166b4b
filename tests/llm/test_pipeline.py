"""Pipeline tests on a synthetic corpus seeded with fake toxic terms, duplicates and benchmark items."""

from collections import Counter

import pytest

import corpus_pipeline
from clinicrelay.storage import materialize_parquet
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    collect_by_id,
    replace_words,
    generate_text,
)

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)
CLEAN = {n: generate_text(n, 120) for n in range(100, 300)}
TOXIC = {
    n: f"{generate_text(n, 50)} grublet {generate_text(f'more{n}', 50)} snarf"
    for n in range(300, 350)
}
DUPLICATES = {400: CLEAN[100], 401: replace_words(CLEAN[101], 0, 1)}
SHARED_PASSAGE_DOCS = {
    n: f"{generate_text(n, 90)} {PASSAGE} {generate_text(f'more{n}', 90)}"
    for n in (500, 501, 502)
}
CONTAMINATED = {600: f"{generate_text(600, 90)} {ITEM}"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | DUPLICATES | SHARED_PASSAGE_DOCS | CONTAMINATED
    rows = [
        (n, text, "en", "web" if n < 270 else "books", len(text))
        for n, text in texts.items()
    ]
    labels = [(n, int(n in TOXIC)) for n in range(100, 340)]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id BIGINT, toxic INT"),
        "benchmark": ([(0, ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_receives_previous_stage_output(spark, data_dir, monkeypatch):
    inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
            assert docs.where("n_chars <> length(text)").isEmpty()
            inputs[name] = collect_by_id(docs, "text")
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    mixed = corpus_pipeline.run(spark, data_dir).collect()

    assert (
        inputs["near_dedup"] == CLEAN | DUPLICATES | SHARED_PASSAGE_DOCS | CONTAMINATED
    )
    assert inputs["substring_dedup"] == CLEAN | SHARED_PASSAGE_DOCS | CONTAMINATED
    deduped_texts = {
        n: SHARED_PASSAGE_DOCS[n].replace(f"{PASSAGE} ", "") for n in (501, 502)
    }
    assert (
        inputs["decontamination"]
        == CLEAN | SHARED_PASSAGE_DOCS | CONTAMINATED | deduped_texts
    )
    assert inputs["mixing"] == CLEAN | SHARED_PASSAGE_DOCS | deduped_texts
    assert all(row.text == inputs["mixing"][row.doc_id] for row in mixed)
    token_counts = Counter(row.source for row in mixed for _ in range(row.n_tokens))
    assert 0.4 < token_counts["books"] / token_counts.total() < 0.43


@pytest.mark.parametrize("rows", [0, 99])
def test_stages_handle_edge_case_and_empty_tables(spark, data_dir, rows):
    docs = input_docs = (
        make_edge_case_documents(spark)
        .selectExpr("*", "'mine' AS removed_chars")
        .limit(rows)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
    mixed = corpus_pipeline.mix(spark, docs, data_dir)
    assert docs.where("removed_chars = 'mine'").count() == min(rows, 10)
    if rows:
        assert_extra_columns_preserved(mixed)
    else:
        assert mixed.isEmpty()
