"""Standardization, correlation and drift, all computed with map-side partial aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import double, finite_or_null
from patronage.operators.profiling import aggregate_per_name
from patronage.session import create_literal_df


@dataclass(frozen=True)
class ColumnScale:
    """Count, mean, population standard deviation and range of a column. Statistics other than `n` are None if empty."""

    name: str
    n: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        return bool(self.std)

    def standardized(self) -> Column:
        """Return the column scaled to mean 0 and standard deviation 1. A constant column becomes 0."""
        return (F.col(self.name) - double(self.mean)) / (self.std or 1.0)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnScale]:
    """Fit scales for finite columns in one pass. Spark ML's scaler is unsuitable: it uses sample standard deviation."""
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    agg_funcs = (F.count, F.avg, F.stddev_pop, F.min, F.max)
    stats = numeric_df.agg(
        *[F.struct(*[agg_func(name) for agg_func in agg_funcs]) for name in columns]
    ).first()
    scales = {}
    for name, (n, mean, std, low, high) in zip(columns, stats, strict=True):
        # Summing equal values accumulates floating-point error, so detect constant columns by their range.
        is_constant = n > 0 and low == high
        scales[name] = ColumnScale(
            name,
            n,
            low if is_constant else mean,
            0.0 if is_constant else std,
            low,
            high,
        )
    return scales


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Standardize columns by their own mean and standard deviation, in place or as new columns with `suffix`."""
    return df.withColumns(
        {
            name + suffix: scale.standardized()
            for name, scale in fit_scales(df, columns).items()
        }
    )


def correlations(
    df: DataFrame, scales: Mapping[str, ColumnScale], pairs: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], float | None]:
    """Return the Pearson correlation of each pair of columns, or None if either is constant.

    It is computed as the mean product of standardized values, which is numerically stable for large means.
    """
    valid_pairs = [pair for pair in pairs if all(scales[name].varies for name in pair)]
    coefficients = dict.fromkeys(pairs)
    if valid_pairs:
        standardized = df.select(
            [scale.standardized().alias(name) for name, scale in scales.items()]
        )
        sums = standardized.agg(
            *[F.sum(F.col(a) * F.col(b)) for a, b in valid_pairs]
        ).first()
        for (a, b), total in zip(valid_pairs, sums, strict=True):
            coefficients[a, b] = max(-1.0, min(1.0, total / scales[a].n))
    return coefficients


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson correlations with one row per pair of distinct columns."""
    scales = fit_scales(df, columns)
    coefficients = correlations(df, scales, list(combinations(columns, 2)))
    return create_literal_df(
        df.sparkSession,
        [
            (a, b, scales[a].n, correlation)
            for (a, b), correlation in coefficients.items()
        ],
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def measure_drift(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the drift of each feature in `new_df`, standardized by the training statistics."""
    scales = fit_scales(train_df, columns)

    def build_drift_aggregates(name: str) -> dict[str, Column]:
        scale = scales[name]
        return {
            "train_mean": double(scale.mean),
            "train_std": double(scale.std),
            "n_new": F.count(name),
            "new_mean_z": F.avg(scale.standardized()),
            "new_std_z": F.stddev_pop(scale.standardized()),
            "n_outside": F.count_if(
                ~F.col(name).between(double(scale.low), double(scale.high))
            ),
        }

    finite_df = new_df.select([finite_or_null(name).alias(name) for name in columns])
    return aggregate_per_name(finite_df, "feature", columns, build_drift_aggregates)
