import random
from collections import defaultdict
from itertools import pairwise

from clinicrelay.algorithms.graphs import connected_components, follow_links


def test_follow_links_resolves_chains_and_handles_cycles(spark):
    chain = [f"c{i}" for i in range(130)]
    cycle_edges = [("in", "a"), ("a", "b"), ("b", "a"), ("self", "self")]
    links_df = spark.createDataFrame(
        [*pairwise(chain), *cycle_edges], "node string, target string"
    )
    resolved = {
        row.node: (row.target, row.hops) for row in follow_links(links_df).collect()
    }
    assert all(resolved[node] == ("c129", 129 - i) for i, node in enumerate(chain[:-1]))
    assert {resolved[node][0] for node in ("in", "a", "b")} <= {"a", "b"}
    assert resolved["self"][0] == "self"


def test_connected_components_handles_long_chains_star_graphs_and_special_characters(
    spark,
):
    rng = random.Random(0)
    chain = [f"c{i}" for i in rng.sample(range(1500), 1500)]
    spokes = [f"s{i}" for i in range(800)]
    edges = [
        *pairwise(chain),
        *[(spoke, "hub") for spoke in spokes],
        *[("alone", "alone"), ("a\x00b", ""), ("a\x00c", "\U0001f600"), ("a\x00b", "")],
    ]
    rng.shuffle(edges)
    # A small chunk size leaves most of the work to the passes that merge across chunks.
    labels_df = connected_components(
        spark.createDataFrame(edges, "left string, right string"), 40
    )
    components = defaultdict(list)
    for row in labels_df.collect():
        components[row.component].append(row.node)
    expected = [
        chain,
        ["hub", *spokes],
        ["alone"],
        ["a\x00b", ""],
        ["a\x00c", "\U0001f600"],
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
