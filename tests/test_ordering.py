import math
import random

import pytest
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import join_lookup
from clinicrelay.algorithms.ordering import (
    exact_percentile,
    max_before,
    min_after,
    sum_after,
    sum_before,
    value_distribution,
    with_global_rank,
    with_running_aggregates,
)
from clinicrelay.session import scoped_settings
from tests.support.compare import get_physical_plan


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    keys = ["hot"] * 1500 + [
        rng.choice("abcxyz") + str(rng.randrange(20)) for _ in range(300)
    ]
    values = [None, *range(-50, 50)]
    return [
        (key, step, rng.choice(values))
        for step, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.fixture
def table(spark, rows, many_partitions):
    return spark.createDataFrame(rows, "key string, step int, value int")


def test_running_aggregates_match_python_reference(table, rows):
    result = with_running_aggregates(
        table,
        ["key"],
        ["step"],
        a=sum_before("value"),
        b=sum_after("value"),
        c=max_before("value"),
        d=min_after("value"),
    ).collect()
    assert sorted(row[:3] for row in result) == sorted(rows)
    for key, step, _, *actual in result:
        preceding = [v for k, _, v in rows[:step] if k == key and v is not None]
        following = [v for k, _, v in rows[step + 1 :] if k == key and v is not None]
        extremes = [max(preceding, default=None), min(following, default=None)]
        assert actual == [sum(preceding), sum(following), *extremes]


def test_hot_key_is_distributed_across_partitions(table):
    numbered_df = with_running_aggregates(
        table, ["key"], ["step"], number=sum_before(F.lit(1))
    )
    rows_with_partition_id = numbered_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == "hot"}) >= 8


def test_percentiles_are_exact(table, rows):
    distribution_df = value_distribution(table.dropna(), ["key"], "value")
    percents = (25, 50, 95)
    percentiles_df = distribution_df.groupBy("key").agg(
        *[exact_percentile("value", p) for p in percents]
    )
    for key, *percentiles in percentiles_df.collect():
        values = sorted(v for k, _, v in rows if k == key and v is not None)
        assert percentiles == [
            values[math.ceil(len(values) * p / 100) - 1] for p in percents
        ]


def test_equal_values_share_a_rank(table):
    ranked_rows = with_global_rank(table.dropna(), "value", "rank").collect()
    values = [row.value for row in ranked_rows]
    expected = {
        value: 1 + sum(other > value for other in values) for value in set(values)
    }
    assert all(row.rank == expected[row.value] for row in ranked_rows)


def test_small_lookup_uses_broadcast_join(table, rows):
    joined_df = join_lookup(table, table.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == len(rows)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_large_lookup_uses_sort_merge_join_with_skew_handling(spark, table, rows):
    joined_df = join_lookup(
        table, table.groupBy("key").count(), ["key"], max_broadcast_bytes=10
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, low_skew_thresholds):
        counts = [row["count"] for row in joined_df.collect()]
    assert len(counts) == len(rows) and counts.count(1500) == 1500
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)
