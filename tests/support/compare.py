"""Compare results as multisets of rows, ignoring row order."""

from collections import Counter


def to_row_multiset(table):
    """Return a Counter of an Arrow table's rows, with floats rounded to 12 significant digits."""
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return repr(value) if isinstance(value, list) else value


def assert_same_table(actual, expected):
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames have the same rows, comparing only the columns in ``expected``."""
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
