import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest

from clinicrelay.llm.mixing import (
    MixConfig,
    count_tokens,
    mix_sources,
    compute_source_weights,
)
from tests.llm.support import assert_extra_columns_preserved, make_edge_case_documents
from tests.support.compare import get_physical_plan

SOURCE_SIZES = {"web": 900, "books": 120, "code": 40, None: 25}
ROWS = [
    (1000 * rank + n, source, 5 + n % 23)
    for rank, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
]
RECIPE = MixConfig(target_entropy=0.8, block_tokens=100)


def weights(spark, token_counts, **config_kwargs):
    totals = spark.createDataFrame(
        [(count,) for count in token_counts], "tokens BIGINT"
    )
    return compute_source_weights(totals, MixConfig(**config_kwargs)).collect()


def table(spark):
    return spark.createDataFrame(ROWS, "doc_id BIGINT, source STRING, n_tokens BIGINT")


@pytest.fixture(scope="module")
def mixed(spark):
    return mix_sources(table(spark), RECIPE)


def test_exponent_meets_target_entropy(spark):
    target_entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    large, small = weights(spark, [900, 100], target_entropy=target_entropy)
    assert large.exponent == pytest.approx(0.5, abs=1e-6)
    assert (large.quota, small.quota) == (750, 250)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    large, small = weights(spark, [900, 100], target_entropy=1.0, max_epochs=2)
    assert large.exponent == pytest.approx(math.log(4, 9), abs=1e-6)
    assert (large.quota, small.quota) == (800, 200)


def test_preserves_balanced_mix_and_rejects_infeasible_budget(spark):
    assert [
        row[1:] for row in weights(spark, [60, 40], target_entropy=0.5, budget=50)
    ] == [
        (1.0, 0.6, 30),
        (1.0, 0.4, 20),
    ]
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, [60, 40], budget=401)


def test_samples_each_source_by_block_until_quota_is_reached(mixed):
    budget = sum(tokens for *_, tokens in ROWS)
    rows_by_source = defaultdict(list)
    for row in mixed.orderBy("position").collect():
        rows_by_source[row.source].append(row)
    assert sum(rows[0].weight for rows in rows_by_source.values()) == pytest.approx(1)
    for source, rows in rows_by_source.items():
        quota = round(rows[0].weight * budget)
        offsets = [0, *accumulate(row.n_tokens for row in rows)]
        assert offsets[-2] < quota <= offsets[-1]
        assert [row.position for row in rows] == pytest.approx(
            [n / quota for n in offsets[:-1]]
        )

        block_keys = [
            key for key, _ in groupby(rows, lambda row: (row.epoch, row.block))
        ]
        assert len(block_keys) == len(set(block_keys))
        epochs = [
            [row.doc_id for row in group]
            for _, group in groupby(rows, lambda row: row.epoch)
        ]
        assert all(len(ids) == len(set(ids)) for ids in epochs)
        assert all(len(ids) == SOURCE_SIZES[source] for ids in epochs[:-1])
        assert len({tuple(ids) for ids in epochs}) == len(epochs) <= RECIPE.max_epochs
    assert (
        len(rows_by_source["web"]) < SOURCE_SIZES["web"]
        and len(rows_by_source[None]) > 2 * SOURCE_SIZES[None]
    )


def test_mix_uses_no_python_udfs_and_is_independent_of_partitioning(spark, mixed):
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed))
    repartitioned_mix = mix_sources(table(spark).repartition(5), RECIPE)
    assert Counter(repartitioned_mix.drop("weight").collect()) == Counter(
        mixed.drop("weight").collect()
    )


def test_proportional_mix_samples_each_edge_case_row_with_tokens_once(spark):
    docs = make_edge_case_documents(spark).withColumn("n_tokens", count_tokens("text"))
    proportional_mix = mix_sources(docs, MixConfig(target_entropy=0))
    assert Counter(proportional_mix.select("doc_id", "n_tokens").collect()) == Counter(
        [
            (1, 80),
            (1, 80),
            (5, 1),
            (6, 150_000),
            (7, 1),
            (8, 4),
            (9, 60),
            (9, 60),
            (None, 60),
        ]
    )
    assert_extra_columns_preserved(proportional_mix)
    assert mix_sources(docs.limit(0)).collect() == []
