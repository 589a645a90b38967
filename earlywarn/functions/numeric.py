"""Numeric SQL expressions. Missing values are always represented as null, never as NaN or infinity."""

from collections.abc import Iterable, Sequence


def finite_or_null(value: str) -> str:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / (denominator + 1)``, which tolerates a zero denominator; null if undefined."""
    return finite_or_null(f"try_divide({numerator}, ({denominator}) + 1D)")


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def or_zero(value: str) -> str:
    return f"coalesce({value}, 0)"


def sum_or_zero(value: str) -> str:
    """Sum over a group, returning 0 if it has no non-null values."""
    return or_zero(f"sum({value})")


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def sum_terms(terms: Iterable[str]) -> str:
    """Sum terms row-wise; null if any term is null, and 0 if there are no terms."""
    return f"({' + '.join(terms) or 0})"


def row_sum(values: Sequence[str]) -> str:
    """Sum the non-null values in each row."""
    return sum_terms(map(or_zero, values))


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values in each row."""
    return sum_terms(f"int({value} IS NOT NULL)" for value in values)


def row_mean(values: Sequence[str]) -> str:
    """Average the non-null values in each row; null if there are none."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_std(values: Sequence[str]) -> str:
    """Compute the sample standard deviation of the non-null values in each row; null if fewer than two.

    Uses pairwise differences, which avoids computing the mean and gives exactly 0 when all
    values are equal.
    """
    squared_diffs = [
        f"pow({a} - {b}, 2)" for i, a in enumerate(values) for b in values[:i]
    ]
    count = row_count(values)
    return f"sqrt(try_divide({row_sum(squared_diffs)}, {count} * ({count} - 1)))"
