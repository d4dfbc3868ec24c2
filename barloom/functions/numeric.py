"""Arithmetic expressions that always represent missing values as NULL, with or without ANSI mode."""

from collections.abc import Iterable

INFINITY = "double('inf')"
NAN = "double('nan')"


def number(value: float) -> str:
    """Return a double literal that preserves the full precision of ``value``."""
    return f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of doubles, encoded as a single string so that long arrays parse quickly."""
    joined_values = ",".join(repr(float(value)) for value in values)
    return f"cast(split('{joined_values}', ',') AS array<double>)"


def is_finite(value: str) -> str:
    """Return a predicate that is false for both infinities and for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Return ``value`` if it is non-null and finite, otherwise ``default``."""
    return f"if({is_finite(value)}, {value}, {default})"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide, returning infinity with the dividend's sign for nonzero/0 and NULL for 0/0."""
    signed_infinity = f"({dividend}) * {INFINITY}"
    return f"nanvl(if(({divisor}) = 0, {signed_infinity}, try_divide({dividend}, {divisor})), NULL)"


def change(end_value: str, start_value: str) -> str:
    """Compute the simple return from ``start_value`` to ``end_value``."""
    return f"({safe_divide(end_value, start_value)} - 1)"


def relative_distance(value: str, baseline: str) -> str:
    """Compute the signed difference between ``value`` and ``baseline`` as a fraction of ``baseline``."""
    return safe_divide(f"({value}) - ({baseline})", baseline)


def log_change(end_value: str, start_value: str) -> str:
    """Compute the log return from ``start_value`` to ``end_value``; NULL unless the ratio is positive and finite."""
    return f"ln({finite_or_default(f'try_divide({end_value}, {start_value})')})"


def zscore(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score; NULL when ``stddev`` is 0, even if the mean has floating-point error."""
    return f"try_divide(({value}) - ({mean}), {stddev})"


def correlation(left: str, right: str) -> str:
    """Aggregate Pearson's r over rows where both values are non-null; NULL if either is constant on those rows.

    Constant columns are detected with min and max, because merging partial aggregates can give them nonzero variance.
    """
    not_null_filter = f"FILTER (WHERE {left} IS NOT NULL AND {right} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({column}) {not_null_filter} < max({column}) {not_null_filter}"
        for column in (left, right)
    )
    stddev_product = (
        f"stddev_pop({left}) {not_null_filter} * stddev_pop({right}) {not_null_filter}"
    )
    return f"if({both_vary}, try_divide(covar_pop({left}, {right}), {stddev_product}), NULL)"
