"""Data quality checks and descriptive statistics for customer tables. Each report is a single aggregation."""

from collections.abc import Callable, Iterable, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import double, finite_or_null, nan_to_null
from patronage.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from patronage.vocabulary import FEATURES

KEY_METRICS = ("total_purchase_amount", "number_of_orders", "recency", "tenure")

_QUARTILE_NAMES = ("q25", "q50", "q75")
# The rank error is at most n / accuracy, which leaves a 5x margin on the documented 0.1% bound.
_SKETCH_ACCURACY = 5_000


def aggregate_per_name(
    df: DataFrame,
    key: str,
    names: Iterable[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row per name with the aggregates from `build_aggs`, in a single pass and even if `df` is empty."""
    structs = [
        F.struct(
            F.lit(name).alias(key),
            *[expr.alias(alias) for alias, expr in build_aggs(name).items()],
        )
        for name in names
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """Count missing (null or NaN) and infinite values per column. Strings count as missing only when null."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = (F.length(name) if (name, "string") in df.dtypes else F.col(name)).cast(
            "double"
        )
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count_if(nan_to_null(value).isNull()),
            "n_infinite": F.count_if(F.abs(value) == inf),
        }

    return aggregate_per_name(df, "column_name", df.columns, build_aggs)


def quality_checks(metrics: DataFrame) -> DataFrame:
    """Count the customers that fail each data quality check. Null and NaN are not violations."""
    violations = {
        "non_positive_amount": F.count_if(F.col("total_purchase_amount") <= 0),
        "no_orders": F.count_if(F.col("number_of_orders") <= 0),
        "negative_recency": F.count_if(F.col("recency") < 0),
    }
    counts = aggregate_per_name(
        metrics,
        "check_name",
        violations,
        lambda name: {"n_customers": violations[name]},
    )
    return counts.withColumn("passed", F.col("n_customers") == 0)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    quartiles = column_quantiles(df, columns, QUARTILES)

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "n_values": F.count(name),
            "mean_value": F.avg(name),
            "std_value": F.stddev_samp(name),
            "min_value": F.min(name),
            **dict(
                zip(_QUARTILE_NAMES, map(double, quartiles[name].values), strict=True)
            ),
            "max_value": F.max(name),
        }

    return aggregate_per_name(
        _finite_doubles(df, columns), "metric", columns, build_aggs
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles (rank error at most 0.1%), in a single pass."""

    def build_aggs(name: str) -> dict[str, Column]:
        estimates = F.percentile_approx(name, list(QUARTILES), _SKETCH_ACCURACY)
        return {
            "n_values": F.count(name),
            "min_value": F.min(name),
            **{alias: estimates[index] for index, alias in enumerate(_QUARTILE_NAMES)},
            "max_value": F.max(name),
        }

    return aggregate_per_name(
        _finite_doubles(df, columns), "metric", columns, build_aggs
    )


def behaviour_means() -> list[Column]:
    """Return aggregate expressions for mean purchase behaviour, weighting all customers equally."""
    return [
        F.avg("avg_order_value").alias("mean_order_value"),
        F.avg("number_of_orders").alias("mean_orders"),
        F.avg("recency").alias("mean_recency"),
        F.avg("tenure").alias("mean_tenure"),
        F.avg("frequency").alias("mean_frequency"),
    ]


def summarize_customers(metrics: DataFrame) -> DataFrame:
    """Return one row with the customer count, mean and median spend, and mean purchase behaviour."""
    (median,) = exact_quantiles(metrics, "total_purchase_amount", [0.5]).values
    return metrics.agg(
        F.count("*").alias("n_customers"),
        F.avg("total_purchase_amount").alias("mean_total"),
        double(median).alias("median_total"),
        *behaviour_means(),
    )


def first_customers(customers: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` rows with the lowest customer IDs, as a deterministic spot check."""
    tiebreak_cols = [name for name in customers.columns if name != "customer_id"]
    return customers.orderBy(F.asc_nulls_last("customer_id"), *tiebreak_cols).limit(n)


def feature_availability(
    customers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report whether each feature is present in a scoring input, and count its null, NaN and infinite values."""
    input_cols = set(customers.columns)

    def build_aggs(name: str) -> dict[str, Column]:
        n_unusable = (
            F.count_if(finite_or_null(name).isNull())
            if name in input_cols
            else F.lit(None).cast("bigint")
        )
        return {
            "is_present": F.lit(name in input_cols),
            "n_rows": F.count("*"),
            "n_unusable": n_unusable,
        }

    return aggregate_per_name(customers, "feature", features, build_aggs)


def _finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        [finite_or_null(name).cast("double").alias(name) for name in columns]
    )
