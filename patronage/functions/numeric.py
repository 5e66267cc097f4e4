"""Numeric expressions that safely handle null, NaN, infinity and division by zero."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double(value: float | None) -> Column:
    """Return a literal of type double, even when `value` is None."""
    return F.lit(value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input. Spark sorts NaN above infinity."""
    value = as_column(value)
    return (value > -inf) & (value < inf)


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are finite in a row."""
    return reduce(and_, map(is_finite, columns))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(as_column(value), double(None))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, as_column(denominator))


def percent_of_total(column: str) -> Column:
    """Return each row's percentage of the column total. The window is unpartitioned: use only on per-tier summaries."""
    return percent(column, F.sum(column).over(Window.partitionBy()))


def lookup(key: Column | str, mapping: Mapping[str, float | None]) -> Column:
    """Return the value mapped to a row's key, or null if absent. Intended for a few keys, such as the tiers."""
    key = as_column(key)
    return F.coalesce(
        *[F.when(key == name, double(value)) for name, value in mapping.items()],
        double(None)
    )


def bucket_index(
    value: Column, bounds: Sequence[float | None], offset: int = 0
) -> Column:
    """Count the ascending `bounds` at or below `value` by binary search. Null falls in the first bucket."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    upper_bucket = bucket_index(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(value >= double(bounds[mid]), upper_bucket).otherwise(
        bucket_index(value, bounds[:mid], offset)
    )
