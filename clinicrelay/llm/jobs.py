"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.llm.backoff import backoff_scores
from clinicrelay.llm.decontamination import flag_contaminated
from clinicrelay.llm.html_text import extract_main_text
from clinicrelay.llm.mixing import count_tokens, mix_sources
from clinicrelay.llm.near_duplicates import cluster_near_duplicates
from clinicrelay.llm.passages import remove_repeated_passages
from clinicrelay.llm.quality import fit_quality, score_quality
from clinicrelay.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from clinicrelay.llm.warc import read_archive, write_archive
from clinicrelay.storage import resolve_output_folder, materialize_parquet

PREDICTION_THRESHOLD = 0.3
# Test folds as (num_folds, fold). A label is held out if crc32(doc_id) % num_folds == fold.
TOXICITY_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_dir = resolve_output_folder(spark, output_dir, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir, payloads=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def learn_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit and calibrate the toxicity model on the labels outside its test fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~_in_fold(*TOXICITY_TEST_FOLD)))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag rejections using per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, data_dir))
    return scored.select(
        *_prediction_columns(TOXICITY_TEST_FOLD), "threshold", "rejected"
    )


def mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule (documents, repeats and order) for a near-uniform source mix."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "source", count_tokens("text").alias("n_tokens")
    )
    return mix_sources(materialize_parquet(token_counts))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and count its total and low-quality lines."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(
        ~_in_fold(*QUALITY_TEST_FOLD)
    )
    return score_quality(docs, fit_quality(docs, train_labels)).select(
        *_prediction_columns(QUALITY_TEST_FOLD),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("bad_lines"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, listing matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select("doc_id", "contaminated", "leaks")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages by removing those that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_chars", "removed_spans")


def _in_fold(num_folds: int, fold: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def _prediction_columns(test_fold: tuple[int, int]) -> list[Column]:
    predicted = (F.col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _in_fold(*test_fold).alias("held_out"),
        F.col("score"),
        predicted,
    ]
