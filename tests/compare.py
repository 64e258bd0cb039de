"""Compare results as multisets of rows, ignoring order but counting duplicates."""

from collections import Counter, namedtuple


def collect_rows(df):
    """Collect a DataFrame as named tuples with timezone-aware timestamps."""
    row_type = namedtuple("Row", df.columns, rename=True)
    return [
        row_type(*values)
        for values in zip(*(c.to_pylist() for c in df.toArrow().columns))
    ]


def _normalize_row(row):
    return tuple(
        f"{value:.11g}" if isinstance(value, float) else value for value in row
    )


def assert_same_rows(actual, expected):
    actual = Counter(map(_normalize_row, actual))
    expected = Counter(map(_normalize_row, expected))
    unexpected = sorted(map(repr, (actual - expected).elements()))
    missing = sorted(map(repr, (expected - actual).elements()))
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus and {len(missing)} missing of {expected.total()} rows\n"
            + "".join(f"surplus: {row[:600]}\n" for row in unexpected[:3])
            + "".join(f"missing: {row[:600]}\n" for row in missing[:3])
        )
