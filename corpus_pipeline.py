"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All but the last preserve the input schema. Extra columns pass
through regardless of name, null text is treated as empty, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicrelay.llm.decontamination import drop_contaminated
from clinicrelay.llm.jobs import learn_toxicity, read_table
from clinicrelay.llm.mixing import count_tokens, mix_sources
from clinicrelay.llm.near_duplicates import drop_near_duplicates
from clinicrelay.llm.passages import remove_repeated_passages
from clinicrelay.llm.toxicity import drop_toxic
from clinicrelay.storage import scratch_tables, materialize_parquet


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The model is trained on the documents labeled in ``labels``; if there are none, all rows are
    kept. Rows are scored independently. Null and rare languages use the default threshold.
    """
    return drop_toxic(docs, learn_toxicity(docs, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Identical rows also collapse to one, and null IDs sort last. Null and empty texts form a
    single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents emptied by the removal are dropped; those with nothing removed are unchanged. Rows
    that share an ID are not deduplicated against each other, and rows with a null ID are excluded
    from matching.
    """
    other_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct(*other_cols).alias("row"))
    )
    is_unchanged = F.col("removed_chars") == 0
    length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_cols = {"text": F.col("text"), "n_chars": length}
    row = F.struct(
        *[
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
    # A plain filter would be pushed down below the passage removal, causing it to run twice.
    return deduped.select(
        F.inline(F.when(is_unchanged | (F.col("text") != ""), F.array(row)))
    )


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is checked independently, regardless of its ID. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a near-uniform source mix, returning one row each time a document is sampled.

    Adds or replaces ``n_tokens``, ``exponent``, ``weight``, ``epoch``, ``block`` and ``position``.
    Null is treated as its own source, and documents with no tokens are never sampled.
    """
    return mix_sources(docs.withColumn("n_tokens", count_tokens("text")))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("decontamination", reject_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_parquet(STAGES[-1][1](spark, docs, sf_dir))
