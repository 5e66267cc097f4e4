"""The `clv` target variable used for model training.

The target is derived from the customer's own metrics, so a model trained on it learns that formula rather than
future value. `patronage.models.forecast` trains on actual subsequent spend instead.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import all_finite, double, nan_to_null
from patronage.operators.quantiles import exact_quantiles
from patronage.vocabulary import METRICS


def with_target(metrics: DataFrame) -> DataFrame:
    """Add `recency_adjusted` (0 is replaced with 1) and `clv` = order value * orders * tenure / adjusted recency."""
    recency_adjusted = F.when(F.col("recency") == 0, 1).otherwise(F.col("recency"))
    clv = (
        F.col("avg_order_value")
        * F.col("number_of_orders")
        * (F.col("tenure") / recency_adjusted)
    )
    return metrics.withColumns(
        {"recency_adjusted": recency_adjusted, "clv": nan_to_null(clv)}
    )


def with_imputed_target(metrics: DataFrame) -> DataFrame:
    """Apply `with_target` and impute infinite `clv` values with the median, computed with infinite values included."""
    customers = with_target(metrics)
    (median,) = exact_quantiles(customers, "clv", [0.5]).values
    fill_value = double(
        median if median is not None and math.isfinite(median) else None
    )
    return customers.withColumn(
        "clv", F.when(F.abs("clv") == math.inf, fill_value).otherwise(F.col("clv"))
    )


def get_trainable_customers(metrics: DataFrame) -> DataFrame:
    """Add the target and keep the customers for which it and all seven metrics are finite."""
    return with_target(metrics).filter(all_finite([*METRICS, "clv"]))
