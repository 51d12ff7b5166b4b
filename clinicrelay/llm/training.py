"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.llm.arrays import combine_chunks
from clinicrelay.llm.frames import sanitize_text
from clinicrelay.storage import scratch_tables


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and bytes of text per class to collect to the driver for training."""

    rows: int = 4000
    text_bytes: int = 12 << 20


def clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one (id, label) row per non-null id labelled 0 or 1. Conflicts resolve to 1."""
    projected = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = projected.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, id_col: str, text_col: str
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts per class, with their labels from (id, label) rows.

    Texts are selected in hash order, skipping any that would exceed ``limits``, so the sample and
    its order are independent of input partitioning. Only the sampled texts go through a Spark
    shuffle.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    text_sizes = texts.select("id", "draw", F.octet_length("text").alias("size")).join(
        labels, "id"
    )
    class_samples = []
    with scratch_tables(spark) as materialize:
        deduped = materialize(first_row_per_key(text_sizes, ["draw"], ["id"]))
        for label in (0, 1):
            candidates = (
                deduped.where(F.col("label") == label)
                .orderBy("draw")
                .limit(limits.rows)
            )
            class_samples.append(
                _take_within_limits(candidates.toArrow(), limits.text_bytes)
            )
    sample_keys = spark.createDataFrame(pa.concat_tables(class_samples), deduped.schema)
    sample_df = first_row_per_key(
        texts.join(F.broadcast(sample_keys), ["id", "draw"]), ["draw"], ["id"]
    )
    sample = sample_df.select("draw", "text", "label").toArrow().sort_by("draw")
    return combine_chunks(sample["text"]), sample["label"].to_numpy()


def _take_within_limits(candidates: pa.Table, byte_budget: int) -> pa.Table:
    mask = []
    for size in candidates["size"].to_pylist():
        mask.append(size <= byte_budget)
        byte_budget -= size * mask[-1]
    return candidates.filter(pa.array(mask, pa.bool_()))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self._rate, self._steps = learning_rate, 0
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update step. Gradients must be in the same order as the parameters."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), grad in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
