"""Near-duplicate document detection using weighted MinHash.

Texts are converted to TF-IDF vectors of word shingles. Improved consistent weighted sampling
(Ioffe, 2010) produces samples that match between two vectors with probability equal to their
weighted Jaccard similarity. Texts that match on a whole band of samples share an LSH bucket, and
are connected by an edge if their exact similarity meets the threshold. Each connected component
is a cluster (``class`` in column names).

Candidate pairs are pruned to avoid an all-pairs comparison, without losing any connection within
a bucket, regardless of its size:

- Identical texts are deduplicated into a single node.
- Only shingles that occur in another document can overlap. This gives an upper bound on a text's
  similarity to any other, which prunes most texts and pairs. Applied to each of a few dozen hash
  bins of shingles, the bound also prunes pairs that differ from their group in different places.
- Each text is first compared only with its bucket's representative (``hub``), which clusters a
  group of near-duplicates in linear time. Only texts left outside the hub's cluster are then
  compared with the rest of the bucket.
- For that second pass, large buckets are split by shingle. Two texts are paired on their rarest
  shared shingle, and their overlap is bounded by the weight of that shingle and all more frequent
  ones (the positional filter of Xiao et al., "Efficient similarity joins for near duplicate
  detection", 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.graphs import connected_components
from clinicrelay.algorithms.ordering import first_row_per_key
from clinicrelay.functions.columns import unique_column_name
from clinicrelay.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    search_sorted,
    from_binary,
    mix64,
    random_bits,
    row_value_counts,
)
from clinicrelay.llm.counts import BLOCK_BYTES, CountLookup, join_counts, measure_corpus
from clinicrelay.llm.frames import text_digest, sanitize_text
from clinicrelay.llm.words import inverse_document_frequency, shingles, split_words
from clinicrelay.storage import Materializer, scratch_tables, materialize_parquet

# Prevents rounding errors from dropping a pair whose similarity is exactly the threshold.
_TOLERANCE = 1e-7
_SHINGLES_PER_BATCH = 256
_PROFILE_BINS = 64
_ROUND_UP_FACTOR = np.float32(1 + 1e-6)


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    A shingle's weight is its term frequency times its smoothed, corpus-wide inverse document
    frequency (IDF). The IDF is floored at ``idf_floor`` times that of a unique shingle, divided by
    the text's median IDF, and capped at 1. This down-weights boilerplate without ever weighting an
    edit above the body of the text. Otherwise near-duplicates would score as less similar the more
    of them there are, because they lower the IDF of their own shingles.

    With 25 bands of 5 samples, a pair with similarity 0.8 has a 1 in 20,000 chance of sharing no
    bucket. Buckets with more than ``crowd_size`` texts count as large and are split by shingle.
    ``crowd_size``, ``tile_size`` and ``block_bytes`` only affect how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 25
    band_samples: int = 5
    seed: int = 0
    crowd_size: int = 32
    tile_size: int = 1024
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning (id, class_id, is_duplicate) for each input row.

    ``class_id`` is the smallest id in the row's cluster, and is null only if all its ids are null.
    ``is_duplicate`` is true if the row's id differs from ``class_id``. Texts without words match
    only identical texts, so null and empty texts form one cluster. Duplicate rows get the same
    result.
    """
    return _assign_clusters(docs, config, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("class_id"),
        (~F.col("id").eqNullSafe(F.col("first.id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, even if the input has duplicate rows.

    The row with the smallest id is kept. Null ids sort last, and the text digest breaks ties.
    """
    node_col = unique_column_name(docs, "node")
    clusters = _assign_clusters(docs, config, id_col, text_col)
    duplicate_nodes = clusters.where(F.col("node") != F.col("first.node")).select(
        F.col("node").alias(node_col)
    )
    hashed_docs = docs.withColumn(node_col, text_digest(text_col))
    distinct_docs = first_row_per_key(
        hashed_docs, [node_col], [F.asc_nulls_last(id_col)]
    )
    return distinct_docs.join(duplicate_nodes.distinct(), node_col, "left_anti").drop(
        node_col
    )


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Draw n consistent weighted samples from one vector, given ``salts`` of shape (5, n)."""
    multipliers = (salts.astype(np.uint32) | 1)[:, :, None]
    sample_idx = np.arange(salts.shape[1])
    min_cost = np.full(len(sample_idx), np.inf, np.float32)
    samples = np.zeros(len(sample_idx), np.uint64)
    for start in range(0, len(keys), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        seeds = mix64(keys[batch] + salts[:, :1]).astype(np.uint32)
        r1, r2, c1, c2, shift = map(_uniform, multipliers, seeds)
        step, scale = -np.log(r1 * r2), -np.log(c1 * c2)
        level = np.floor(np.log(weights[batch]) / step + shift)
        cost = np.log(scale) - step * (level - shift + 1)
        min_idx = cost.argmin(axis=1)
        batch_samples = (
            keys[batch][min_idx]
            + level[sample_idx, min_idx].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        samples = np.where(cost[sample_idx, min_idx] < min_cost, batch_samples, samples)
        min_cost = np.minimum(min_cost, cost[sample_idx, min_idx])
    return samples


def _uniform(multipliers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return a pseudorandom value in the open interval (0, 1) for each multiplier and seed."""
    odd = ((multipliers * seeds) >> 8 | 1).view(np.int32)
    return odd.astype(np.float32) * np.float32(2**-24)


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each input row's id, its node (text digest) and its cluster's first (id, node)."""
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("node", text_digest("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        vectors = materialize(
            _with_lsh_buckets(_build_tfidf_vectors(texts, config), config)
        )
        buckets = vectors.select(
            F.explode("buckets").alias("group"), _text_summary(F.col("node"))
        )
        members = materialize(_with_group_stats(buckets, materialize))
        hub_pairs = members.where(_is_candidate_pair("text", "hub")).select(
            "text.node", "hub.node"
        )
        hub_edges = materialize(_verify_pairs(hub_pairs, vectors, config))
        candidate_groups = _build_candidate_groups(
            members, vectors, connected_components(hub_edges), config, materialize
        )
        candidate_pairs = _generate_candidate_pairs(
            materialize(_with_group_stats(candidate_groups, materialize)), config
        )
        components = connected_components(
            hub_edges.union(_verify_pairs(candidate_pairs, vectors, config))
        )

    assignments = materialize_parquet(
        texts.join(components, "node", "left").select(
            "id", "node", F.coalesce("component", "node").alias("component")
        )
    )
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "node")).alias(
        "first"
    )
    return assignments.join(
        materialize_parquet(assignments.groupBy("component").agg(first)), "component"
    )


def _build_tfidf_vectors(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build a TF-IDF vector for each distinct text that could have a near-duplicate.

    ``total`` is the vector's total weight. ``reach`` is the maximum total a near-duplicate can
    have, since the overlap cannot exceed the weight of the shingles shared with other documents.
    ``profile`` splits that shared weight by hash bin. ``rarest`` lists the shingles that could be
    the rarest in a sufficient overlap, each with the ``reach`` that would apply in that case.
    """
    corpus = measure_corpus(texts)
    num_docs = corpus.documents
    threshold = config.threshold - _TOLERANCE

    def count_shingles(column: pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
        return row_value_counts(shingles(split_words(column), config.shingle_words))

    def extract_keys(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        yield count_shingles(column)[0].values

    def vectorize(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        keys, counts = count_shingles(block["text"])
        doc_freqs = lookup_counts(0, keys.values)
        min_idf = config.idf_floor * inverse_document_frequency(1, num_docs)
        idf = np.maximum(inverse_document_frequency(doc_freqs, num_docs), min_idf)
        median_idf = np.repeat(keys.holding(idf).medians(), keys.lengths())
        weights = keys.holding(
            (counts * np.minimum(idf / median_idf, 1)).astype(np.float32)
        )
        num_shingles = np.maximum(keys.holding(counts).sums(), 1)
        shared_weights = weights.where(doc_freqs > 1)
        total = weights.sums()
        shared_total = shared_weights.sums()
        is_candidate = (total > 0) & (shared_total >= threshold * total)
        columns = {
            "node": block["node"],
            "total": total,
            "reach": _max_match_weight(shared_total, total, threshold),
            "rarity": keys.holding(counts * idf).sums() / num_shingles,
            "profile": _build_weight_profiles(
                keys.values[doc_freqs > 1], shared_weights
            ).to_lists(),
            "keys": keys.to_binary(),
            "weights": weights.to_binary(),
            "rarest": _select_rarest_shingles(
                keys, weights.values, doc_freqs, is_candidate, threshold
            ),
        }
        return pa.table(columns).filter(is_candidate)

    schema = (
        "node STRING, total DOUBLE, reach DOUBLE, rarity DOUBLE, profile ARRAY<FLOAT>, "
        "keys BINARY, weights BINARY, rarest ARRAY<STRUCT<group: BIGINT, reach: DOUBLE>>"
    )
    vectors = join_counts(
        corpus, extract_keys, vectorize, schema, block_bytes=config.block_bytes
    )
    return first_row_per_key(vectors, ["node"], ["total"])


def _max_match_weight(
    overlap: np.ndarray, total: np.ndarray, threshold: float
) -> np.ndarray:
    return overlap / threshold + overlap - total


def _select_rarest_shingles(
    keys: Ragged,
    weights: np.ndarray,
    doc_freqs: np.ndarray,
    row_mask: np.ndarray,
    threshold: float,
) -> pa.Array:
    match_bounds = np.zeros(len(weights))
    for row in np.flatnonzero(row_mask):
        order = keys.offsets[row] + keys.holding(doc_freqs)[row].argsort(kind="stable")
        suffix_sums = np.cumsum(weights[order[::-1]], dtype=float)[::-1]
        in_prefix = (doc_freqs[order] > 1) & (suffix_sums >= threshold * suffix_sums[0])
        match_bounds[order[in_prefix]] = _max_match_weight(
            suffix_sums[in_prefix], suffix_sums[0], threshold
        )
    prefix_keys = keys.where(match_bounds > 0)
    fields = [prefix_keys.values.view(np.int64), match_bounds[match_bounds > 0]]
    return prefix_keys.holding(
        pa.StructArray.from_arrays(fields, ["group", "reach"])
    ).to_lists()


def _build_weight_profiles(keys: np.ndarray, weights: Ragged) -> Ragged:
    """Sum each row's weights by hash bin, rounding up."""
    bin_idx = weights.owners() * _PROFILE_BINS + (keys % _PROFILE_BINS).view(np.int64)
    sums = np.bincount(bin_idx, weights.values, len(weights) * _PROFILE_BINS).astype(
        np.float32
    )
    return Ragged(sums * _ROUND_UP_FACTOR, np.arange(len(weights) + 1) * _PROFILE_BINS)


def _with_lsh_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    salts = random_bits(5 * config.bands * config.band_samples, config.seed).reshape(
        5, -1
    )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(keys: pa.Array, weights: pa.Array) -> pa.Array:
        signatures = np.uint64(
            [weighted_samples(*row, salts) for row in _unpack_vectors(keys, weights)]
        )
        band_hashes = (
            mix64(signatures + salts[0]).reshape(-1, config.band_samples).sum(axis=1)
        )
        return Ragged(
            band_hashes.view(np.int64), np.arange(len(keys) + 1) * config.bands
        ).to_lists()

    return vectors.withColumn("buckets", compute_buckets("keys", "weights"))


def _text_summary(cluster_id: Column) -> Column:
    """Build the per-text struct used for grouping. Texts with the lowest mean IDF sort first."""
    return F.struct(
        "rarity", "node", "total", "reach", cluster_id.alias("class")
    ).alias("text")


def _with_group_stats(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Add the group's ``size`` and ``hub``, keeping only rows that could gain an edge in it."""
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("text").alias("hub"),
        F.min("text.total").alias("lightest"),
        (F.min("text.class") != F.max("text.class")).alias("divided"),
    )
    multi_cluster_groups = materialize(group_stats.where("divided").drop("divided"))
    within_bound = F.col("text.reach") >= F.col("lightest")
    return (
        members.join(multi_cluster_groups, "group").where(within_bound).drop("lightest")
    )


def _build_candidate_groups(
    members: DataFrame,
    vectors: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return a (group, text, profile) row for each of a text's blocking keys.

    The keys are the text's small buckets, plus its rarest shingles if it is in any large bucket.
    """
    is_large_bucket = F.col("size") > config.crowd_size
    node_buckets = members.groupBy("text.node").agg(
        F.collect_list(F.when(~is_large_bucket, F.struct("group", "text.reach"))).alias(
            "small"
        ),
        F.bool_or(is_large_bucket).alias("crowded"),
    )
    groups = F.when(F.col("crowded"), F.concat("small", "rarest")).otherwise(
        F.col("small")
    )
    texts = materialize(
        vectors.join(node_buckets, "node")
        .join(components, "node", "left")
        .select(
            "node", "total", "rarity", "profile", "component", groups.alias("groups")
        )
    )
    exploded = texts.select("*", F.inline("groups"))
    return exploded.select(
        "group", _text_summary(F.coalesce("component", "node")), "profile"
    )


def _generate_candidate_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate the pairs within each group that could still merge two clusters.

    At least one text in such a pair is outside the hub's cluster. To limit skew, large groups are
    salted with a ``tile`` join key, and the texts outside that cluster are replicated to each tile.
    """
    num_tiles = F.ceil(F.col("size") / config.tile_size)
    non_hub_members = members.where(F.col("text.class") != F.col("hub.class")).select(
        "group",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("text").alias("other"),
        F.col("profile").alias("other_profile"),
    )
    salted_members = members.withColumn(
        "tile", F.pmod(F.xxhash64("text.node"), num_tiles)
    )
    bin_overlaps = F.zip_with("profile", "other_profile", lambda a, b: F.least(a, b))
    overlap_bound = F.aggregate(
        bin_overlaps, F.lit(0.0), lambda acc, weight: acc + weight
    )
    threshold = config.threshold - _TOLERANCE
    required_overlap = (
        threshold / (1 + threshold) * (F.col("text.total") + F.col("other.total"))
    )
    return (
        non_hub_members.join(salted_members, ["group", "tile"])
        .where(
            _is_candidate_pair("text", "other") & (overlap_bound >= required_overlap)
        )
        .select(
            F.least("text.node", "other.node"), F.greatest("text.node", "other.node")
        )
    )


def _is_candidate_pair(left: str, right: str) -> Column:
    left, right = F.col(left), F.col(right)
    within_bounds = (left["total"] <= right["reach"]) & (
        right["total"] <= left["reach"]
    )
    return (left["class"] != right["class"]) & within_bounds


def _verify_pairs(
    pairs: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (left, right) node pairs whose weighted Jaccard similarity meets the threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_vectors = _unpack_vectors(batch["left_keys"], batch["left_weights"])
            right_vectors = _unpack_vectors(batch["right_keys"], batch["right_weights"])
            similarity = np.array(
                [_weighted_jaccard(*a, *b) for a, b in zip(left_vectors, right_vectors)]
            )
            is_match = similarity >= config.threshold - _TOLERANCE
            yield batch.select(["left", "right"]).filter(pa.array(is_match))

    pairs = pairs.toDF("left", "right").distinct()
    for side in ("left", "right"):
        side_vectors = vectors.select("node", "keys", "weights")
        # A hash join would hold a partition's vectors in memory; a sort-merge join can spill them.
        side_vectors = side_vectors.toDF(side, f"{side}_keys", f"{side}_weights").hint(
            "merge"
        )
        pairs = pairs.join(side_vectors, side)
    return pairs.mapInArrow(filter_similar, "left STRING, right STRING")


def _unpack_vectors(
    keys: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(from_binary(keys, np.uint64), from_binary(weights, np.float32))


def _weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    is_shared, indices = search_sorted(other_keys, keys)
    overlap = np.minimum(weights[is_shared], other_weights[indices[is_shared]]).sum(
        dtype=float
    )
    return overlap / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - overlap
    )
