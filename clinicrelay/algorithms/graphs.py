"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is written to shared storage to truncate lineage and survive executor loss. The
intermediate tables are deleted once the result is saved.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.storage import scratch_tables, materialize_parquet

EDGES_PER_TASK = 200_000


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve (node, target) links, at most one per node, to terminal nodes by pointer jumping.

    Returns (node, target, hops). The target is the first node without an outgoing link. If the
    path enters a cycle, the target is an arbitrary node in that cycle.
    """
    with scratch_tables(links.sparkSession) as materialize:
        paths = materialize(
            links.select("node", "target", F.lit(1).cast("bigint").alias("hops"))
        )
        # Each iteration doubles the distance covered, and an acyclic path never repeats a link.
        for _ in range(max(paths.count() - 1, 0).bit_length()):
            next_paths = paths.toDF("target", "next_target", "more_hops")
            paths = materialize(
                paths.join(next_paths, "target", "left").select(
                    "node",
                    F.coalesce("next_target", "target").alias("target"),
                    (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
                )
            )
        return materialize_parquet(paths)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for undirected (left, right) edges between string node IDs.

    The label is an arbitrary node of the component. Each iteration splits the edges into partitions
    of ``edges_per_task`` and merges every node into a connected one of lower random priority, which
    shrinks the graph by a constant factor even if it is one long chain (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The final iteration runs on a single
    partition. Adjacency lists are never collected, so a high-degree node costs only a partial
    aggregation and a skew join.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.select("left", "right"))
        merges = []
        while (num_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
            roots = _find_local_roots(
                edges.repartition(num_partitions), seed=len(merges)
            )
            min_root = F.min(F.struct("priority", "component"))["component"]
            merges.append(
                materialize(roots.groupBy("node").agg(min_root.alias("component")))
            )
            edges = materialize(_contract_edges(edges, merges[-1]))

        labels = _find_local_roots(edges.coalesce(1), seed=len(merges)).select(
            "node", "component"
        )
        for mapping in reversed(merges):
            final_labels = materialize(labels).toDF("component", "final")
            labels = mapping.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize_parquet(labels)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node connected to it within each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [
            arr
            for column in zip(*(batch.columns for batch in batches))
            for arr in column
        ]
        if not arrays:
            return
        endpoints = pa.Table.from_struct_array(pa.chunked_array(arrays))
        distinct_nodes = endpoints.group_by(
            ["node", "priority"], use_threads=False
        ).aggregate([])
        nodes = distinct_nodes.sort_by(
            [("priority", "ascending"), ("node", "ascending")]
        )
        left, right = (
            pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
        )
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            low, high = np.sort([parent[left], parent[right]], axis=0)
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = nodes.take(parent).rename_columns(["component", "priority"])
        yield from roots.append_column("node", nodes["node"]).to_batches()

    def with_priority(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(seed), node_col)
        return F.struct(
            F.col(node_col).alias("node"), priority.alias("priority")
        ).alias(node_col)

    return edges.select(with_priority("left"), with_priority("right")).mapInArrow(
        find_roots, "component STRING, priority BIGINT, node STRING"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("left", "one"), "left")
        .join(labels.toDF("right", "other"), "right")
        .where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )
