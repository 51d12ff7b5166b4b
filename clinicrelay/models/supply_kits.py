"""Cluster facilities by the mix of drug classes they dispense so each cluster can share a kit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.storage import materialize_checkpoint

_MAX_STARTS = 10
_MAX_ITERATIONS = 300


def facility_groups(
    entries: DataFrame,
    medications: DataFrame,
    num_clusters: int = 4,
    min_lines: int = 10,
) -> DataFrame:
    """Return the cluster and centroid distance for each facility with enough drug lines."""
    shares = materialize_checkpoint(
        _compute_drug_class_shares(entries, medications, min_lines)
    )
    clustered = _assign_kmeans_clusters(
        shares.withColumn("features", array_to_vector("mix")), num_clusters
    )
    centroids = clustered.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "facility_code", "drug_lines", "cluster_id", distance.alias("centre_distance")
    )


def _compute_drug_class_shares(
    entries: DataFrame, medications: DataFrame, min_lines: int
) -> DataFrame:
    """Compute each known drug class's share of drug lines per facility, ordered by class name."""
    class_lookup = medications.select("medication_id", "drug_class").dropna()
    classes = class_lookup.select(F.sort_array(F.collect_set("drug_class"))).scalar()
    shares = F.transform(
        "classes",
        lambda name: F.zeroifnull(F.col("lines_by_class")[name]) / F.col("drug_lines"),
    )
    return (
        entries.where(F.isnotnull("facility_code"))
        .select(
            "facility_code", F.explode("drugs.medication_id").alias("medication_id")
        )
        .join(class_lookup, "medication_id")
        .groupBy("facility_code", "drug_class")
        .count()
        .groupBy("facility_code")
        .agg(
            F.sum("count").alias("drug_lines"),
            F.map_from_entries(F.collect_list(F.struct("drug_class", "count"))).alias(
                "lines_by_class"
            ),
        )
        .where(F.col("drug_lines") >= min_lines)
        .withColumn("classes", classes)
        .select("facility_code", "drug_lines", shares.alias("mix"))
    )


def _assign_kmeans_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` using k-means, reseeding until it converges with no empty clusters."""
    num_clusters = min(num_clusters, shares.select("mix").distinct().count())
    if num_clusters < 2:
        return shares.withColumn("cluster_id", F.lit(0))
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-9)
        model = kmeans.setPredictionCol("cluster_id").fit(shares)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(shares)
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} groups in {_MAX_STARTS} starts"
    )
