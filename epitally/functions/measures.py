"""Shared aggregation and arithmetic helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, unhex, when


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return the 64-bit sum of each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null unless `denominator` is positive."""
    return when(denominator > 0, numerator / denominator)


def clip_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def fingerprint(payload: Column | str) -> Column:
    """Return the SHA-256 digest, a fixed-size substitute for the payload in shuffles and state."""
    return unhex(sha2(payload, 256))
