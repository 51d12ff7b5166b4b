"""Predict which patients are likely to miss their next refill."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.operators.patients import GRACE_DAYS, visit_window
from clinicrelay.storage import materialize_checkpoint

_DEFAULT_RISK = 0.5


def predict_missed_refills(visits: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict missed-refill probability for visits from ``cutoff_date`` on that have a due date.

    A logistic regression is trained on the visits whose outcome was known before the cutoff.
    """
    visit_features = materialize_checkpoint(
        visits.withColumn("features", _build_features())
        .where(F.isnotnull("due_on"))
        .select("patient_guid", "dispensed_on", "due_on", "missed", "features")
    )
    training = visit_features.where(F.date_add("due_on", GRACE_DAYS) < cutoff_date)
    scored = visit_features.where(F.col("dispensed_on") >= cutoff_date)
    if training.isEmpty():
        scored = scored.withColumn("risk", F.lit(_DEFAULT_RISK))
    else:
        examples = training.withColumn("label", F.col("missed").cast("double"))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        scored = model.transform(scored).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("patient_guid", "dispensed_on", "missed", "risk")


def _build_features() -> Column:
    """Build point-in-time features from refill history and the days until the next refill is due.

    There is no leakage: a prior visit's lateness depends on its next visit, at the latest this one.
    """
    history_window = visit_window().rowsBetween(Window.unboundedPreceding, -1)
    days_late = F.col("days_late")
    # Adding one to the refill count shrinks the averages toward zero for short histories.
    weight = 1 / (F.count(days_late).over(history_window) + 1)
    missed_count = F.count_if(days_late > GRACE_DAYS).over(history_window)
    # Use a log-like scale, clipped so very early refills count the same as slightly early ones.
    lateness = F.when(
        days_late <= GRACE_DAYS, F.asinh(F.greatest(days_late, F.lit(-5)))
    )
    total_lateness = F.sum(lateness).over(history_window)
    log_interval = F.log(F.date_diff("due_on", "dispensed_on"))
    features = (weight, missed_count * weight, total_lateness * weight, log_interval)
    return array_to_vector(F.array(*map(F.zeroifnull, features)))
