"""Exact comparison of results, regardless of row order."""

from collections import Counter


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_column(df, column):
    """Collect the values of one column or expression, preserving row order."""
    return df.select(column).toArrow()[0].to_pylist()


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list has the expected rows in any order, counting duplicates."""
    actual_counts = _to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = _to_multiset(expected)
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert not missing and not extra, (
        f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:3]}; "
        f"{len(extra)} too many, such as {sorted(extra, key=repr)[:3]}"
    )


def _to_multiset(rows):
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
