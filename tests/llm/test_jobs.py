"""Tests that run the corpus jobs against the sample tables."""

import html
import re
import zlib

import pytest
from pyspark.sql import functions as F

from clinicrelay.llm import jobs
from tests.llm.support import collect_by_id


def test_extracted_text_matches_article_element(spark, sample_dir):
    expected = {}
    for page in jobs.read_table(spark, sample_dir, "pages").collect():
        article = re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n\n".join(filter(None, blocks))
    extracted = jobs.extract_pages(spark, sample_dir)
    assert dict(extracted.select("page_id", "text").collect()) == expected


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "accuracy"),
    [
        (jobs.classify_toxicity, "toxic", 4, 2, 0.9),
        (jobs.classify_quality, "quality", 5, 0, 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, fold, accuracy
):
    scored = job(spark, sample_dir)
    rows = scored.collect()
    labels = jobs.read_table(spark, sample_dir, "labels")
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    true_labels = collect_by_id(labels, label)
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) >= accuracy * len(test_rows)

    is_test_row = F.col("doc_id").isin([row.doc_id for row in test_rows])
    flipped_labels = labels.withColumn(
        label, F.when(is_test_row, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = jobs.read_table(spark, sample_dir, "documents").repartition(3)
    masked_docs = docs.withColumns({"lang": F.lit("xx"), "source": F.lit("other")})
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(job(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_id(scored, "score")
    )
