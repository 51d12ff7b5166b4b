"""Score documents for toxicity with a CNN and filter them using per-language thresholds."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import with_join_hint
from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm.convnet import ConvNet, encode_words, fit_convnet
from clinicrelay.llm.frames import make_text_udf, sanitize_text
from clinicrelay.llm.training import SampleLimits, sample_labelled_texts, clean_labels
from clinicrelay.storage import materialize_parquet

DEFAULT_THRESHOLD = 0.3
# Calibrated thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# One fold is held out of training for threshold calibration.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights (always 16 MB) and (language, threshold) rows for calibrated languages."""

    network: Broadcast[dict]
    thresholds: DataFrame
    default_threshold: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    default_threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    The network is fitted on a sample of an 80% training split, capped by ``limits``. All labelled
    documents in the 20% holdout are used to calibrate the thresholds. Null ids and labels are
    ignored. If there are no labelled documents, the model rejects nothing.
    """
    valid_labels = clean_labels(labels, id_col, label_col)
    is_holdout = F.pmod(F.hash(sanitize_text(text_col)), F.lit(_NUM_FOLDS)) == 0
    texts, targets = sample_labelled_texts(
        docs.where(~is_holdout), valid_labels, limits, id_col, text_col
    )
    weights = vars(fit_convnet(encode_words(texts), targets))
    network = docs.sparkSession.sparkContext.broadcast(weights)

    holdout = (
        docs.where(is_holdout)
        .select(id_col, text_col, lang_col)
        .toDF("id", "text", "language")
    )
    scored = holdout.join(valid_labels, "id").withColumn(
        "score", _score_column(network, "text")
    )
    thresholds = materialize_parquet(calibrate_thresholds(scored, default_threshold))
    return ToxicityModel(network, thresholds, default_threshold)


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_examples: int = 20
) -> DataFrame:
    """Select the threshold that maximises F1 per language from (language, score, label) rows.

    Ties are broken by distance to ``default``, then by the lower threshold. Languages with fewer
    than ``min_examples`` of either label are omitted. Null is treated as a separate language.
    """
    bucket = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy("language", bucket).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    lang_window = Window.partitionBy("language")
    desc_window = lang_window.orderBy(F.desc("step"))
    num_toxic = F.sum("toxic").over(lang_window)
    num_rows = F.sum("rows").over(lang_window)
    true_positives = F.sum("toxic").over(desc_window)
    num_rejected = F.sum("rows").over(desc_window)
    # All thresholds above the next lower non-empty bucket, up to this one, reject the same rows.
    min_step = F.lead("step", default=0).over(desc_window) + 1
    nearest_step = F.least(
        "step", F.greatest(min_step, F.lit(round(default * _THRESHOLD_STEPS)))
    )
    candidates = histogram.select(
        "language",
        (nearest_step / _THRESHOLD_STEPS).alias("threshold"),
        (2 * true_positives / (num_toxic + num_rejected)).alias("f1"),
        F.least(num_toxic, num_rows - num_toxic).alias("examples"),
    ).where((F.col("examples") >= min_examples) & (F.col("threshold") > 0))
    order_by = [F.desc("f1"), F.abs(F.col("threshold") - default), "threshold"]
    return first_row_per_key(candidates, ["language"], order_by).select(
        "language", "threshold"
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``score`` (0 to 1), the ``threshold`` for the row's language, and ``rejected``.

    The score depends only on the full text, so identical texts get identical scores. Null texts and
    texts without words are scored as empty. Rows scoring at or above the threshold are rejected.
    Uncalibrated languages fall back to the model's default threshold.
    """
    join_key = unique_column_name(docs, "language")
    threshold_col = unique_column_name(docs, "threshold")
    thresholds = with_join_hint(model.thresholds.toDF(join_key, threshold_col))
    new_columns = {
        "score": _score_column(model.network, text_col),
        "threshold": F.coalesce(threshold_col, F.lit(model.default_threshold)),
    }
    return (
        docs.join(thresholds, F.col(lang_col).eqNullSafe(F.col(join_key)), "left")
        .withColumns(new_columns)
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
        .drop(join_key, threshold_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` rejects, preserving the input columns."""
    wrapped = docs.select(text_col, lang_col, F.struct("*")).toDF("text", "lang", "row")
    return score_toxicity(wrapped, model).where(~F.col("rejected")).select("row.*")


def _score_column(network: Broadcast[dict], text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            ConvNet(**network.value).scores(encode_words(texts)), pa.float64()
        )

    return make_text_udf(score_batch, "double")(text_col)
