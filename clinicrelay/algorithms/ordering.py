"""Ranking and running aggregates per key that stay parallel under data skew.

A plain window sends all rows of a key to one task. These helpers avoid that bottleneck.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import join_lookup
from clinicrelay.functions.columns import unique_column_name
from clinicrelay.storage import materialize_checkpoint

_CHUNK_COL = "_chunk"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` below 1,000 Spark also applies the limit before the shuffle (a partial
    WindowGroupLimit), so each task emits at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    rank_col = unique_column_name(df, "rank")
    return top_n_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Define a sum over the following rows, which is 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a max over the preceding rows. Acts as ``lag`` on a struct led by the sort key."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a min over the following rows. Acts as ``lead`` on a struct led by the sort key."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. Keys must not be null, and ``order_by`` must be unique within a key.

    Rows are range-partitioned by (keys, order_by) into evenly sized chunks, so a hot key spans many
    chunks. A window runs within each chunk and is combined with the carry-over from the key's other
    chunks. Range boundaries are sampled; the checkpoint keeps them stable if executors are lost.
    """
    chunked = materialize_checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _CHUNK_COL, F.spark_partition_id()
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    chunk_totals = chunked.groupBy(_CHUNK_COL, *keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carry_overs = chunk_totals.select(
        _CHUNK_COL,
        *keys,
        *[
            _aggregate_over_window(spec._replace(value=name), keys, [_CHUNK_COL]).alias(
                carry_cols[name]
            )
            for name, spec in aggregates.items()
        ],
    ).where(reduce(or_, map(F.isnotnull, carry_cols.values())))
    # Keep one chunk per task; hash partitioning would put several chunks of a hot key in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunked.repartitionById(num_partitions, _CHUNK_COL)
    # Safe to broadcast: only a chunk's first and last keys can span other chunks, so there are
    # at most two carry-over rows per shuffle partition, regardless of data size.
    return repartitioned.join(
        F.broadcast(carry_overs), [_CHUNK_COL, *keys], "left"
    ).select(
        *df.columns,
        *[
            spec.combine(
                _aggregate_over_window(spec, [_CHUNK_COL, *keys], order_by),
                F.col(carry_cols[name]),
            ).alias(name)
            for name, spec in aggregates.items()
        ],
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each value's ``frequency`` per key, with the row counts ``below`` and ``above`` it."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    return with_running_aggregates(
        histogram,
        keys,
        [value_col],
        below=sum_before("frequency"),
        above=sum_after("frequency"),
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of :func:`value_distribution` to a nearest-rank percentile."""
    cum_count = F.col("below") + F.col("frequency")
    return F.min(
        F.when(
            100 * cum_count >= percent * (cum_count + F.col("above")), F.col(value_col)
        )
    )


def with_global_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add each row's rank in the whole table: 1 plus the number of rows with a greater value."""
    df = materialize_checkpoint(df)
    ranks = value_distribution(df.withColumn("_table", F.lit(0)), ["_table"], value_col)
    return join_lookup(
        df, ranks.select(value_col, (F.col("above") + 1).alias(rank_col)), [value_col]
    )


def _aggregate_over_window(
    spec: RunningAggregate, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    direction = F.desc if spec.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return spec.aggregate(spec.value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
