"""General-purpose column helpers that PySpark does not provide."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def map_lookup(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])[
        key
    ]


def let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name
